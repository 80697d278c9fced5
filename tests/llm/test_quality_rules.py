import re
from collections import Counter

from starloom.llm import quality_rules as Q

SPACE = r"[^\x20\x09-\x0D]+"


def brute(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        dup += bool(re.search(SPACE, line)) and line in seen
        seen.add(line)
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again), failed


def body(i, n=12):
    return "\n".join(" ".join(f"w{i}x{j}y{k}" for k in range(8)) for j in range(n))


def test_counts_match_a_plain_reading(spark, odd_rows):
    rows = odd_rows + [(50, "a b c\nA b c\na b c\n a b c\n\n  \n  \nx|y <z> é#$ a b c d"), (51, body(1) + "\n" + body(1, 3)), (None, "x y")]
    docs = spark.createDataFrame([(i, t, "h", "clash") for i, t in rows], "doc_id long, text string, source string, N_words string")
    got = Q.judged(docs).select("doc_id", *Q._COUNTS.names, "base_failed").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *brute(t)) for i, t in rows), key=repr)


def test_boilerplate_goes_and_depleted_documents_with_it(spark):
    menu = [f"Menu{k} entry{k} number{k} of{k} this{k} site{k}" for k in range(10)]
    rows = [(i, body(i) + "\n" + "\n".join(menu), "a") for i in range(30)]        # pages with a menu
    rows += [(100, "\n".join(menu).upper() + "\nfew own words", "a")]               # nothing but the menu
    rows += [(101, "\n".join(menu) + "\n" + body(7, 1), "b")]                       # another host
    rows += [(200 + i, body(500), None) for i in range(40)]                         # copies, left to deduplication
    rows += [(300 + i, body(900 + i), "a") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for most in (Q.MOST_SHARED, 3):  # the frequent lines broadcast, and joined
        kept = {r.doc_id: r.text for r in Q.keep_good(docs, most_shared=most).collect()}
        assert set(kept) == {r[0] for r in rows} - {100}
        assert kept[3] == body(3) and kept[101] == rows[31][1] and kept[205] == body(500)


def verdicts(rows, most_docs=10):
    """``kept`` by reading every text: lines in more than ten different texts of a host go, and what loses most of its words."""
    words = lambda line: tuple(re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), line)))
    texts = Counter()
    for host, text in {(h, t or "") for _, t, h in rows}:
        texts.update({(host, words(x)) for x in text.split("\n") if words(x)})
    lost = lambda text, host: sum(len(words(x)) for x in text.split("\n") if texts[host, words(x)] > most_docs)
    return sorted(((i, not brute(t)[5] and 2 * lost(t or "", h) <= brute(t)[0]) for i, t, h in rows), key=repr)


def template_pages(shares=(60, 83, 91, 98)):
    """Made-up pages: 40 for each share of menu lines around a different text, and richer ones with the same menus."""
    rows = []
    for share in shares:
        menu = "\n".join(f"Menu{share}x{k} " + " ".join(f"entry{k}x{j}" for j in range(7)) for k in range(share))
        own = lambda i, n: "\n".join(" ".join(f"p{share}w{i}x{j}y{k}" for k in range(8)) for j in range(n))
        rows += [(share * 100 + i, menu + "\n" + own(i, 100 - share), "a") for i in range(40)]
        rows += [(share * 100 + 50 + i, menu + "\n" + own(50 + i, share + 5), "a") for i in range(3)]
    return rows


def test_template_pages_go_whatever_their_share(spark, odd_rows):
    copies = [(200 + i, body(500, 30).replace(f"w500x{i}y3", f"other{i}"), "a") for i in range(30)]  # near copies of each other
    rows = template_pages() + copies + [(300 + i, body(600), None) for i in range(20)] + [(i, t, "a") for i, t in odd_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted(map(tuple, Q.judged(docs).select("doc_id", "kept").collect()), key=repr)
    assert got == verdicts(rows)
    assert [i for i, kept in got if kept] == [300 + i for i in range(20)] + [s * 100 + 50 + i for s in (60, 83, 91, 98) for i in range(3)]


def test_near_copies_are_left_to_deduplication(spark):
    rows = template_pages((60, 83))
    rows += [(200 + i, body(500, 30).replace(f"w500x{i}y3", f"other{i}"), "a") for i in range(30)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, source string, _host string, N_words int")
    got = Q.keep_good(docs, near_copies_once=True).collect()
    assert {r.doc_id for r in got} == {200 + i for i in range(30)} | {s * 100 + 50 + i for s in (60, 83) for i in range(3)}
    assert all(r._host == "x" and r.N_words == 5 and "Menu" not in r.text for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert Q.judged(docs).count() == 0 and Q.keep_good(docs).columns == docs.columns
