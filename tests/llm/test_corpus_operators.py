"""The corpus operators against brute force, exact round trips and held-out rows."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalgrid.llm import (
    compression_rules, inner_products, labelled, licenses, mixing, near_duplicates, packed_ids, packing, quality_model, sharding, toxicity,
)
from pedalgrid.llm.best_fit import best_fit_decreasing
from pedalgrid.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, size string, part string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Texts made up for these tests: null, empty, repeated, very long, and columns with names the operators use inside."""
    rng = np.random.default_rng(3)
    word = ["".join(rng.choice(list("abcdeilnorst"), rng.integers(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choice(word, int(n))) for n in rng.integers(60, 400, 60)]
    near = [t.replace(t.split()[5], "changed", 1) for t in texts[:15]]
    rows = [None, "", " \n\t", "one", "one", "é ñ 你好", *texts, *texts[:10], *near, " ".join(rng.choice(word, 30_000))]
    data = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", "x", "y") for k, t in enumerate(rows)]
    return spark.createDataFrame([*data, (None, "no id here", None, None, None, None), data[8]], SCHEMA)


def _texts(docs):
    return Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_best_fit_fills_the_tightest_window():
    window, offset, opened = best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert (window, offset, opened) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_pieces_cover_every_id_once(spark, odd_docs):
    from pedalgrid.llm.tokens import document_ids, tokenizer_dir

    rows = packing.pack_documents(odd_docs, size=64).collect()
    want = Counter()
    for (doc_id, text), n in _texts(odd_docs).items():
        ids = document_ids(text, tokenizer_dir())
        for start in range(0, len(ids), 64):
            want[doc_id, start, zlib.crc32(ids[start : start + 64].tobytes()), len(ids)] += n
    assert Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows) == want
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_ids_equal_those_of_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer

    from pedalgrid.llm.tokens import document_ids, tokenizer_dir

    reference = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    for _, text in [*_texts(odd_docs), (0, "end <|endoftext|> it's  12 \n\n x")]:
        assert document_ids(text, tokenizer_dir()).tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_documents_can_be_restored_from_matrices(spark, odd_docs):
    from pedalgrid.llm.tokens import document_ids, tokenizer_dir

    docs = odd_docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    parts = defaultdict(dict)
    for r in packed_ids.segments(packed_ids.pack_ids(docs, size=64, height=5)).collect():
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u2").tolist()
    restored = {k: [i for _, ids in sorted(v.items()) for i in ids] for k, v in parts.items()}
    assert restored == {k: document_ids(t, tokenizer_dir()).tolist() for k, t in _texts(docs)}


def test_mix_meets_its_targets(spark, odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(odd_docs.repartition(5)).collect()))
    by = defaultdict(list)
    for r in rows:
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        by[r.source].append(r)
    total, sizes = sum(r["size"] for r in rows), {s: sum(r["size"] for r in g) for s, g in by.items()}
    weight = dict(zip(sorted(by, key=lambda s: (s is None, s)), [5, 2, 1, 5], strict=True))
    full: set = set()
    while True:  # raise all targets together, setting aside those that reach their limit
        level = (1.5 * total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in by if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for s, group in by.items():
        target = 2 * sizes[s] if s in full else level * weight[s]
        assert group[0].target == pytest.approx(target)
        longest = max(r["size"] for r in group)  # one that outweighs all others can't be made up for
        assert abs(sum(r.taken for r in group) - target) <= max(100, 0.02 * target, 2 * longest - sizes[s])


def test_shards_are_even_and_maps_move_little(spark, odd_docs, tmp_path):
    placed, first = sharding.place_records(odd_docs, shards=4)
    shards = defaultdict(list)
    for r in placed.collect():
        shards[r.shard].append(r.slot)
    assert sum(map(len, shards.values())) == odd_docs.count()
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    sizes = {slot: 10 + slot % 7 for slot in range(sharding.SLOTS)}
    even = sharding.first_map(40).rebalanced(sizes)
    grown = even.rebalanced(sizes, 41)
    load = Counter()
    for slot, shard in enumerate(grown.shard_of):
        load[shard] += sizes[slot]
    assert max(load.values()) < 1.01 * min(load.values())
    assert sum(a != b for a, b in zip(even.shard_of, grown.shard_of, strict=True)) < 0.05 * sharding.SLOTS
    grown.write(spark, str(tmp_path / "maps"))
    assert sharding.read_map(spark, str(tmp_path / "maps"), grown.version) == grown


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    docs = odd_docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    sets = {k: set(shingle_set(t.encode(), 2).tolist()) for k, t in _texts(docs)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size=2).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_copies_edited_in_different_places_join_their_original(spark):
    """Texts made up for this test: each copy is similar to its original only, whose id is in the middle."""
    rng = np.random.default_rng(11)
    rows = []
    for original in (1000, 4000):
        words = [f"w{original}x{k}" for k in range(600)]
        for k in range(original - 1000, original + 1001):
            copy = list(words)
            for at in rng.choice(120, 0 if k == original else 11, replace=False):
                copy[5 * at + 2] = f"e{k}x{at}"
            rows.append((k, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = near_duplicates.near_duplicates(docs).groupBy("component_id").count().collect()
    assert {tuple(r) for r in got} == {(0, 2001), (3000, 2001)}


def test_greatest_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 40)) * rng.uniform(0.1, 2, (300, 1))
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, x[7].tolist()), (301, None), (302, [None] * 40), (303, [float("nan")] * 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.vstack([x, x[7]])).astype(int)
    want = set()
    for q in range(0, 301, 50):
        scores = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:5]
        want |= {(q, rank + 1, k, -s) for rank, (s, k) in enumerate(scores)}
    for block in (8192, 2):
        got = inner_products.greatest_products(vectors, F.col("vec_id") % 50 == 0, block=block)
        assert {tuple(r) for r in got.collect()} == want


def test_products_of_empty_and_very_long_vectors(spark):
    """Vectors made up for the test, with products beyond doubles and beyond 64 bits."""
    rows = [(0, []), (1, []), (50, [1e8, 1.0]), (51, [1e8, 2.0]), (52, [1e15, 0.0]), (53, [-1e200, 0.0]), (54, [0.5, 0.5]), (54, [0.5, 0.5]), (None, [1.0, 1.0])]
    whole = [(k, [int(np.floor(256 * v)) for v in x]) for k, x in rows if k is not None]
    want = []
    for q, x in whole:
        if q % 50 == 0:
            scores = sorted((-min(max(sum(a * b for a, b in zip(x, y, strict=True)), -(2**63)), 2**63 - 1), k) for k, y in whole if k != q and len(y) == len(x))
            want += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, inner_products.greatest_products(vectors, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_measures_count_whole_texts():
    text = "a b c d a b c x\n\na b c d a b c x\n#|é"
    assert compression_rules.measures(text.encode()) == (17, 19, 2, 1, 16)


def test_compression_rejects_repeats_and_keeps_prose(spark, odd_docs):
    rows = {r.doc_id: r for r in compression_rules.compression_quality(odd_docs).collect()}
    assert rows[0].ratio is None and rows[0].n_words == 0 and not rows[0].kept
    assert all(rows[k].kept for k in range(6, 60))
    bad = spark.createDataFrame([(1, " ".join(f"w{k % 9}" for k in range(900))), (2, os.urandom(9000).hex())], "doc_id long, text string")
    assert not any(r.kept for r in compression_rules.compression_quality(bad).collect())


def _labelled_texts():
    """Texts made up for the test: every third one holds a made-up insult with some ending."""
    rng = np.random.default_rng(2)
    plain = ["".join(rng.choice(list("aeinorstl"), rng.integers(2, 8))) for _ in range(500)]
    for k in range(600):
        words = rng.choice(plain, 40).tolist()
        if k % 3 == 0:
            words[int(rng.integers(40))] = "zugbow" + str(rng.choice(["", "s", "ish", "er"]))
        yield " ".join(words), int(k % 3 == 0)


def test_toxicity_is_learned_from_text_labels():
    rows = list(_labelled_texts())
    model = toxicity.train([toxicity.words(t) for t, _ in rows[:400]], [y for _, y in rows[:400]])
    scores = model.scores([t.encode() for t, _ in rows[400:]])
    assert np.mean([(s >= 0.7) == y for s, (_, y) in zip(scores, rows[400:], strict=True)]) > 0.97
    gapped, clean, empty = model.scores([b"you z-u-g-b-o-w there", b"", b" "])
    assert gapped > 0.7 > max(clean, empty)


def test_scores_and_filters_take_odd_rows(spark, odd_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_model.fit_quality(odd_docs, labels, sample=50)
    assert labelled.scored(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    assert labelled.filtered(odd_docs, model, lambda s: True).exceptAll(odd_docs).isEmpty()
    assert toxicity.fit_toxicity(odd_docs, labels.filter("doc_id < 0")).scores([b"any"])[0] < 0.5


def test_licences_are_named_and_confirmed(spark, odd_docs):
    texts = [(900, "some words\nThis work is licensed under the GNU General Public License, version 3.\nmore"), (901, "Released under the MIT License."),
             (902, "The driver lost his license in public.")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = {r.doc_id: (r.family, r.confirmed) for r in licenses.find_licenses(docs, licenses.train_licenses(spark, docs)).collect()}
    assert found[900] == ("gpl", True) and found[901] == ("mit", True)
    assert all(v == ("none", False) for k, v in found.items() if k not in (900, 901))


def test_short_licence_notices_are_found(spark, odd_docs):
    """Notices made up for this test, none of which says licence or copyright."""
    notices = {910: ("apache-2.0", "Released under Apache 2.0."), 911: ("gpl", "Distributed under GPLv3 or later"), 912: ("cc-by-sa", "CC-BY-SA 4.0")}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(k, f"some words\n{t}\nmore") for k, (_, t) in notices.items()], "doc_id long, text string"))
    found = {r.doc_id: (r.family, r.confirmed) for r in licenses.find_licenses(docs, licenses.train_licenses(spark, docs)).collect()}
    assert {k: v for k, v in found.items() if v[0] != "none"} == {k: (family, True) for k, (family, _) in notices.items()}


def test_words_that_no_notice_has_do_not_change_its_chance(spark, odd_docs):
    """Notices made up for this test, each with other words around it."""
    around = ["plum kettle", "violet harbour", "granite otter", "walnut lantern"]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(920 + k, f"{w} released under the MIT License. {w}") for k, w in enumerate(around)], "doc_id long, text string"))
    found = licenses.find_licenses(docs, licenses.train_licenses(spark, docs)).filter("doc_id >= 920").collect()
    assert {r.family for r in found} == {"mit"} and len({round(r.probability, 9) for r in found}) == 1


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.limit(0)
    assert packing.pack_documents(none).isEmpty() and packed_ids.pack_ids(none).isEmpty()
    assert mixing.mix_sources(none).isEmpty() and compression_rules.compression_quality(none).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty() and sharding.place_records(none)[0].isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert inner_products.greatest_products(vectors, F.col("vec_id") % 50 == 0).isEmpty()


def test_members_connected_with_all_hubs_of_a_node_are_left_out(spark):
    nodes = spark.createDataFrame([(1, t, 0) for t in range(6)] + [(2, 0, 0), (2, 5, 0), (3, 5, 0)], "node long, text long, sketch long")
    parts = spark.createDataFrame([(0, 0), (1, 0), (2, 0), (3, 3)], "text long, part long")
    held = spark.createDataFrame([(1, 0, 0, 0), (2, 0, 0, 0), (2, 3, 0, 3)], "node long, hub long, hub_sketch long, hub_part long")
    left = {(r.node, r.text) for r in near_duplicates._apart(nodes, parts, held).collect()}
    assert left == {(1, 3), (1, 4), (1, 5), (2, 0), (2, 5)}


def test_wanted_rows_are_picked_and_turned_into_sets_in_one_step(spark):
    docs = spark.createDataFrame([(k, f"word{k} and more") for k in range(50)], "doc_id long, text string")
    pairs = spark.createDataFrame([(3, 7), (7, 9)], "a long, b long")
    lengths = near_duplicates._among(docs, "doc_id", pairs, lambda batches: (b.select(["doc_id"]) for b in batches), docs.select("doc_id").schema)
    assert {r.doc_id for r in lengths.collect()} == {3, 7, 9}
    assert lengths._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_few_wanted_ids_make_a_small_bitmap(spark):
    marks = near_duplicates._marks(spark.range(300).selectExpr("id AS a", "id + 1000 AS b"))
    assert marks.nbytes <= 1 << 17 and 590 <= np.unpackbits(marks).sum() <= 600


def test_members_alike_have_one_row_each(spark):
    """200 texts of one node that all agree, and one that agrees with none."""
    rng = np.random.default_rng(1)
    same, other = (rng.integers(0, 1 << 16, 128).astype("<u2").tobytes() for _ in range(2))
    signed = spark.createDataFrame([*((k, bytearray(same)) for k in range(200)), (200, bytearray(other))], "text long, signature binary")
    members = signed.selectExpr("1L AS node", "text", "text AS part")
    got = [tuple(r) for r in near_duplicates._alike(members, signed, 0.8).collect()]
    assert sorted(got) == [(k, 0) for k in range(200)]


def test_links_within_a_group_connect_what_all_pairs_would(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)  # several blocks
    rng = np.random.default_rng(8)
    docs = []
    for k in range(90):  # chains in which only neighbours are similar
        words = [f"g{k % 3}w{i + 4 * (k // 3)}" for i in range(60)]
        docs.append((int(k), " ".join(words)))
    rng.shuffle(docs)
    docs = spark.createDataFrame([(int(k), str(t)) for k, t in docs], "doc_id long, text string")
    group = docs.selectExpr("doc_id AS text", "0L AS hub")
    sets = near_duplicates._full_sets(group.toDF("a", "b"), docs, 1)
    links = near_duplicates._met(group, group, sets, 80, near_duplicates.spanning_links, same=True)
    assert {(r.node, r.component) for r in near_duplicates.components(links).collect()} == {(k, k % 3) for k in range(90)}


def test_spanning_links_are_few_and_connect_all():
    linked = np.random.default_rng(4).random((70, 50)) < 0.03
    linked[:20, :20] = True

    def groups(rows, columns):
        at = np.arange(120)
        for _ in at:
            for r, c in zip(rows, columns + 70, strict=True):
                at[r] = at[c] = min(at[r], at[c])
        return at.tolist()

    rows, columns = near_duplicates.spanning_links(linked)
    assert linked[rows, columns].all() and len(rows) < 120
    assert groups(rows, columns) == groups(*np.nonzero(linked))


def test_nodes_of_one_text_are_dropped_with_one_shuffle(spark):
    nodes = spark.createDataFrame([(1, 5, 0), (1, 6, 0), (2, 5, 0), (3, 7, 0)], "node long, text long, sketch long")
    shared = near_duplicates._shared(nodes)
    assert {(r.node, r.text) for r in shared.collect()} == {(1, 5), (1, 6)}
    assert shared._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
