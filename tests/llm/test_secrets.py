import base64
import gzip
import random
import re
import textwrap
import zlib
from urllib.parse import quote

from starloom.llm import secrets as S

#: All credentials here are made up for the tests.
PLAIN = "password = hunter2hunter2"


def spans(text):
    return [(S.KINDS[k], text[a:b]) for a, k, b in S.find_secrets(text)[1]]


def test_plain_finds():
    text = f"é TOKEN: 'abcdef' secret=token = abcdefgh api_key=\"12345\" AKIA{'Q' * 16} AKIAQ {'ab12' * 6} {'ab12' * 5}abc ſecret=abcdefg"
    assert spans(text) == [("assign", "TOKEN: 'abcdef"), ("access", "AKIA" + "Q" * 16), ("hex", "ab12" * 6)]


def test_nested_layers_map_to_their_place():
    inner = base64.b64encode(gzip.compress(quote(PLAIN, safe="").encode(), mtime=0)).decode()
    for wrapped in (base64.b64encode(PLAIN.encode()).decode(), inner, base64.b64encode(inner.encode()).decode().rstrip("="),
                    base64.urlsafe_b64encode(zlib.compress(PLAIN.encode())).decode()):
        assert ("assign", wrapped) in spans(f"ünï {wrapped} end")
    for wrapped in ("password%20%3D%20hunter2hunter2", "password \\u003d hunter2hunter2", "password &#61; hunter2hunter2", "passwor%2564=hunter2hunter2"):
        assert ("assign", wrapped) in spans(f"xy {wrapped}, more")
    assert spans("a%20b " + "word " * 30 + "%%% 100% \\u12 &#99999999; %ff") == []


def test_wrapped_base64_is_one_run():
    noise = " ".join(quote(str(i * i)) for i in range(3000, 3060))
    for width in (64, 76):
        for pad in range(width):  # the credential at every place in its line
            lines = textwrap.wrap(base64.b64encode(f"{'x ' * 30}{' ' * pad}{PLAIN} {noise}".encode()).decode(), width)
            found = {t for k, t in spans("-----BEGIN DATA-----\n" + "\n".join(lines) + "\n-----END DATA-----")}
            at = (60 + pad) * 4 // 3 // width, (60 + pad + len(PLAIN) - 1) * 4 // 3 // width
            assert "\n".join(lines[at[0]: at[1] + 1]) in found
        packed = base64.b64encode(gzip.compress(f"{noise} {PLAIN}".encode(), mtime=0)).decode()
        for between in ("\n", "\r\n", "\n  ", "\\n"):
            wrapped = between.join(textwrap.wrap(packed, width))
            assert spans(f"key: {wrapped}") == [("assign", wrapped)] and S.find_secrets(wrapped)[2] == 0


def test_base64_behind_other_characters_of_its_alphabet():
    run = base64.b64encode(PLAIN.encode()).decode()
    for before in ("/callback/", "/a/bc/def/", "id-", "my_key_", "/eJxx/abc/"):  # the last looks compressed at first
        assert spans(f"see {before}{run} end") == [("assign", run)]


def test_compressed_data_that_end_early_are_counted():
    packed = zlib.compress(f"{PLAIN} {' '.join(map(str, range(500)))}".encode())
    base, every, unopened = S.find_secrets(base64.b64encode(packed[: len(packed) // 2]).decode())
    assert unopened == 1 and len(every) > len(base)


def test_inflates_to_the_end(monkeypatch):
    monkeypatch.setattr(S, "CHUNK", 1000)
    monkeypatch.setattr(S, "OVERLAP", 100)
    for before in range(900, 1100, 7):  # the credential at every place of a chunk
        packed = base64.b64encode(zlib.compress((" " * before + PLAIN + " " * 5000).encode())).decode()
        assert spans(packed) == [("assign", packed)] and S.find_secrets(packed)[2] == 0


def test_data_that_inflate_to_themselves_end(monkeypatch):
    monkeypatch.setattr(S, "_inflated", lambda layer, place: [(layer.swapcase(), place)])
    assert spans(PLAIN) == [("assign", PLAIN)]


def test_what_stands_around_a_credential_does_not_matter():
    encoded = lambda data: base64.b64encode(data).decode()
    plain, more = PLAIN.encode(), " ".join(map(str, range(300))).encode()
    members = gzip.compress(more, mtime=0) + gzip.compress(plain, mtime=0)
    data = [b"\x01\x02\xe9" * 30 + plain, "é".encode("latin-1") * 70 + plain, PLAIN.encode("utf-16"), PLAIN.encode("utf-16-be"), members, b"\xff\x00" + members]
    for raw in data:
        assert [k for k, _ in spans(f"see {encoded(raw)} end")] == ["assign"], raw[:20]
    for packed in (gzip.compress(plain, mtime=0), zlib.compress(plain), members):
        for written in (quote(packed, safe=""), "".join(f"\\x{b:02x}" for b in packed), "".join(f"%{b:02X}" for b in packed)):
            assert "assign" in [k for k, _ in spans(f"see {written} end")]


def test_random_nested_encodings():
    draw = random.Random(4)
    layers = [
        lambda d: base64.b64encode(d), lambda d: base64.urlsafe_b64encode(d).rstrip(b"="), lambda d: b"/path/" + base64.b64encode(d),
        lambda d: base64.b64encode(gzip.compress(d, mtime=0)), lambda d: base64.b64encode(draw.randbytes(draw.randrange(90)) + zlib.compress(d)),
        lambda d: quote(d, safe="").encode(), lambda d: b"".join(b"%%%02x" % b for b in d), lambda d: b"".join(b"\\u%04x" % b for b in d),
        lambda d: b"".join(b"&#%d;" % b for b in d), lambda d: "\n".join(textwrap.wrap(base64.b64encode(d).decode(), 76)).encode(),
        lambda d: base64.b64encode(d.decode("latin-1").encode("utf-16")), lambda d: quote(zlib.compress(d), safe="").encode(),
    ]
    for _ in range(300):
        chosen, data = [draw.randrange(len(layers)) for _ in range(draw.randrange(1, 4))], f"{'é ' * draw.randrange(40)}{PLAIN} end".encode()
        for i in chosen:
            data = layers[i](data)
        text = f"ünï {data.decode()} end"
        found = [(a, b) for a, k, b in S.find_secrets(text)[1] if k == 0]
        assert found and all(4 <= a < b <= len(text) - 4 for a, b in found), chosen


def test_table(spark, odd_rows):
    rows = odd_rows + [(50, f"x {PLAIN}")]
    got = {r.doc_id: r for r in S.with_secrets(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, Spans string")).collect()}
    assert got[50].spans == f"assign:2:{2 + len(PLAIN)}" == got[50].base_spans and got[50].n_assign == 1
    assert got[0].spans == "" and S.with_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert re.fullmatch("(|hex:.*)", got[1].spans)
