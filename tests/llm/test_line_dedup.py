import re
from collections import defaultdict

from starloom.llm import line_dedup as L

LONG = "This line is shared by MANY documents, word for word"


def brute(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    found = defaultdict(list)
    for doc, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            found[k].append(doc)
    keeper = {k: max((d for d in v if d is not None), default=None) for k, v in found.items() if len(k) >= 40 and len(v) >= 5}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in keeper or keeper[key(x)] == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_matches_a_plain_reading(spark, odd_rows):
    rows = odd_rows + [(20 + i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nÄÖ {'é' * 40} É\nend") for i in range(9)]
    rows += [(40, "\n".join(["x"] * 150 + [LONG, "y", LONG] + ["z"] * 90 + [LONG.lower()])), (40, LONG), (None, LONG), (None, LONG + "\n"), (60, "only four share this line, which is long enough\n")]
    rows += [(61 + i, "only four share this line, which is long enough") for i in range(3)] + [(70, f"ÄÖ {'é' * 40} é"), (71, LONG), (71, LONG)]
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "doc_id long, text string, N_Lines int, _id string")
    got = L.without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows)
    assert L.without_repeated_lines(docs.limit(0)).count() == 0
