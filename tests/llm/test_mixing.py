import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import mixing as M


def reshared(sizes):
    """Targets by resharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        for s in [s for s in free if target[s] >= 3 * sizes[s]]:
            target[s] = 3.0 * sizes[s]
            free.discard(s)
    return target


def documents():
    rows = [(i, f"s{i % 4}", " ".join(f"w{i}x{k}" for k in range(40 + 37 * i % 300))) for i in range(300)]
    rows += [(1000 + i, "Z", f"few words {i}") for i in range(6)] + [(2000 + i, None, "  no source\n" * 30) for i in range(20)]
    return rows + [(3000, "s1", None), (None, "s2", ""), (None, "s2", "without id"), (7, "s3", rows[7][2]), (7, "s3", rows[7][2]), (4000, "hot", "word " * 30000)]


def test_takes_near_the_target_and_never_more_than_three_times(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = Counter()
    for _, s, t in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    want = reshared(sizes)
    out = M.words_taken(docs, part_words=5000)
    got = out.collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, _, t in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert {round(r.target, 4) for r in got} == {round(want[s], 4) for s in sizes}
    for size, target in {(r.source_size, r.target) for r in got}:
        taken = sum(r.taken for r in got if (r.source_size, r.target) == (size, target))
        assert abs(taken - target) <= max(130, 0.03 * target)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, M.words_taken(docs.repartition(7), part_words=5000).collect()), key=repr)


def test_slots_permute_blocks(spark):
    targets = spark.createDataFrame([(1, 1000, 2500), (2, 7, 21), (3, 1, 2), (4, 5, 0)], "source_no int, n_blocks long, n_slots long")
    for span in (1, 64):
        slots = M.drawn_slots(targets, shard_slots=100, span_blocks=span)
        got = {(r.source_no, r.block): r.n for r in slots.groupBy("source_no", "block").agg(F.count("*").alias("n")).collect()}
        assert Counter(n for (s, _), n in got.items() if s == 1) == {3: 500, 2: 500}
        assert all(got[2, b] == 3 for b in range(7)) and got[3, 0] == 2
        shards = {(r.source_no, r.slot // 1000, r.slot % 1000 // span, r.shard) for r in slots.filter("source_no = 1").collect()}
        assert len(shards) == 2 * -(-1000 // span) + -(-500 // span)  # neighbours stay together
    assert all(M.PRIME % d for d in range(2, 1 << 20 | 1))
    a, b, n = (1 << 40) - 87, (1 << 40) - 3, (1 << 40) - 1
    assert spark.range(1).select(M.times_mod(F.lit(a), F.lit(b), F.lit(n))).first()[0] == a * b % n


def test_mix_holds_the_words_it_planned(spark):
    docs = spark.createDataFrame([(*r, 5) for r in documents()], "doc_id long, source string, text string, n_chars int")
    plan = {(r.doc_id, r.size): r.taken for r in M.words_taken(docs.dropDuplicates(["doc_id", "text"])).collect()}
    taken = Counter()
    for r in M.mixed(docs).collect():
        taken[r.doc_id] += len(r.text.split())
    want = Counter()
    for (i, _), n in plan.items():
        want[i] += n
    assert taken == +want and M.mixed(docs).columns == docs.columns


def test_each_shard_holds_the_blocks_drawn_for_it(spark):
    # Made-up documents of one block each, so that every row of the mix is one slot.
    rows = [(i, f"s{i % 3}", " ".join(f"w{i}x{k}" for k in range(M.BLOCK_WORDS))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = spark.createDataFrame([(1, 300, 150), (2, 300, 300), (3, 300, 450)], "source_no int, n_blocks long, n_slots long")
    want = Counter((r.shard, f"s{r.source_no - 1}") for r in M.drawn_slots(targets, shard_slots=100, span_blocks=1).collect())
    got = M.mixed(docs, shard_slots=100, span_blocks=1).withColumn("shard", F.spark_partition_id()).collect()
    assert Counter((r.shard, r.source) for r in got) == want and {s for s, _ in want} == set(range(9))
    # Each source's counts spread as draws do: about its slots / 9 a shard, neither equal nor far off.
    for source, slots in (("s0", 150), ("s1", 300), ("s2", 450)):
        counts = [want[s, source] for s in range(9)]
        assert len(set(counts)) > 1 and 1 < sum((n - slots / 9) ** 2 / (slots / 9) for n in counts) < 27


def test_parts_in_the_order_of_the_files_are_the_text(spark):
    rows = [(*r, 5, "kept", i) for i, r in enumerate(documents())]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars int, _id string, _size int")
    whole = {(r.doc_id, r.text.split()[0]): r for r in docs.collect() if (r.text or "").split()}
    for options in ({"shard_slots": 50, "span_blocks": 1}, {"shard_slots": 50, "span_blocks": 8}, {"shard_slots": 400}):
        mix = M.mixed(docs, **options).withColumn("shard", F.spark_partition_id()).collect()
        taken, open_copies, n_cut = Counter(), {}, 0
        for r in sorted(mix, key=lambda r: r.shard):
            taken[r.doc_id] += len(r.text.split())
            assert r._id == "kept" and r.n_chars >= len(r.text)
            # A part goes on with the copy that waits for as many characters as it has left.
            before = next((b for b in open_copies.get(r.doc_id, []) if b[1] == r.n_chars and whole[r.doc_id, b[0].split()[0]].text.startswith(b[0] + r.text)), None)
            text = r.text
            if before:
                open_copies[r.doc_id].remove(before)
                text = before[0] + r.text
            if r.n_chars > len(r.text):
                open_copies.setdefault(r.doc_id, []).append((text, r.n_chars - len(r.text)))
                n_cut += 1
            assert whole[r.doc_id, text.split()[0]].text.startswith(text)
        assert not any(open_copies.values()) and n_cut
        want = Counter()
        for r in M.words_taken(docs.dropDuplicates(["doc_id", "text"]), **options).collect():
            want[r.doc_id] += r.taken
        assert taken == +want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert M.words_taken(docs).count() == 0 and M.mixed(docs).count() == 0
