"""Corpus operators against plain versions of the same rules, on small rows that include odd ones."""

import base64
import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from invigil.llm import exact_dedup, fingerprints, lm_scoring, near_dedup, packing, piece_encoding, pretokens, token_counts, token_files, toxicity, warc
from invigil.llm.components import connected_components
from invigil.session import fresh_work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"
WORDS = [a + b for a in "ba de fi go lu mar nes pol ri ton".split() for b in "da ke li mo nu".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: copies, near copies, ties, null, empty, blank, short and very long ones."""
    base = prose(1, 200)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(10, 60, 5)]
    return [" ".join(base), "\n".join(base), " ".join(base).title(), *near, None, "", " \t\n", "one", "One", "one two", "é中💩 " * 3,
            " ".join(prose(2, 30_000)), *(" ".join(prose(s, 60 + s)) for s in range(3, 12))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The columns ``kept`` and ``row`` clash with names that the operators use."""
    rows = [(i, t, "en", "hot" if i % 3 else None, len(t or ""), "k", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, monkeypatch):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(n.encode()).hexdigest()) for n, g in groups.items() for _, i in g}
    for frequent in (False, True):  # the second time every repeated text is spread and merged again
        if frequent:
            monkeypatch.setattr(exact_dedup, "SAMPLE_PER_PARTITION", 4)
            assert exact_dedup.frequent_texts(docs)
        found = exact_dedup.group_exact_duplicates(docs, ["doc_id"]).collect()
        assert {r["row"]["doc_id"]: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_exact_duplicates_keep_one_of_repeated_rows(docs, nothing):
    assert exact_dedup.drop_exact_duplicates(docs.union(docs)).count() == exact_dedup.drop_exact_duplicates(docs).count()
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.drop_exact_duplicates(nothing).count() == 0


def sets_of(texts, size):
    out = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    sets, group = sets_of(texts, size), list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, size).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_blocks_of_a_shared_bucket_lose_no_similar_pair(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 4)
    r = np.random.default_rng(3)
    base = r.integers(0, 1 << 63, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[r.random(100) < 0.9], r.integers(0, 1 << 63, 5, dtype=np.uint64)])) for _ in range(40)]
    nodes = spark.createDataFrame([(i, len(s), bytearray(near_dedup.parity_sketch(s))) for i, s in enumerate(sets)],
                                  "node long, n_shingles long, parity binary")
    component = [0 if i < 9 else i for i in range(40)]
    placed = spark.createDataFrame([(7, i, c) for i, c in enumerate(component)], "key long, node long, component long")
    found = {tuple(p) for p in near_dedup._within_reach(placed, nodes, 80).collect()}
    pairs = {(a, b) for b in range(40) for a in range(b) if component[a] != component[b]}
    similar = {(a, b) for a, b in pairs if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= found < pairs


def test_near_duplicates_of_nothing(nothing):
    assert near_dedup.drop_near_duplicates(nothing).columns == nothing.columns


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def odd_texts(pieces, n=3000):
    r = random.Random(4)
    return ["".join(r.choices(pieces, k=r.randint(0, 20))) for _ in range(n)] + ["", " ", "  a  ", "\n"]


def test_token_counts_and_ids_equal_the_library():
    path = token_counts.vocabulary_path()
    library, own = tokenizers.Tokenizer.from_file(path), pretokens.encoder(path)
    for pieces in ([*"aBst'0.,! \n", "ing", "the"], [*"aΣσ<|>\x1c\xa0é中💩 ", "<|endoftext|>", "</w>"],
                   [*"aİıſK²½ªµ×÷ßŒ\x85\xad0’“”—… \t", "it’s", "don't", "\u0301"]):
        cases = [*odd_texts(pieces), "中" * 300, "a" * 300 + " " + "“" * 300]
        want = [library.encode(t, add_special_tokens=False).ids for t in cases]
        assert own.count(cases).tolist() == [len(w) for w in want]
        assert own.encode(cases) == [np.array(w, "<i4").tobytes() for w in want]


def test_pieces_equal_the_library():
    path = token_counts.vocabulary_path(piece_encoding.VOCABULARY)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.encoder(path)
    for t in odd_texts([*"abeinst  .,0▁é中💩\n\x00", "ing", "   ", "<s>", "<0x0A>"]):
        assert np.frombuffer(own.encode(t), "<i4").tolist() == library.encode(t), t


def test_long_runs_of_spaces_encode_quickly():
    path = token_counts.vocabulary_path(piece_encoding.VOCABULARY)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.encoder(path)
    for text in (" " * 100_000, "a" + " " * 99_999 + "word", "  \n " * 20_000):
        start = time.process_time()
        found = own.encode(text)
        assert time.process_time() - start < 5
        assert np.frombuffer(found, "<i4").tolist() == library.encode(text)


def test_encoded_documents(spark, docs, texts):
    """Also for repeated rows, null and empty texts."""
    path = token_counts.vocabulary_path(piece_encoding.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = piece_encoding.encode_documents(docs.union(docs), path).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert r[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids) if ids else ""))


def test_counted_documents(spark, docs, texts):
    path = token_counts.vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    found = token_counts.count_tokens(docs.union(docs), path, limit=60).collect()
    assert len(found) == 2 * len(texts) and {r.over_limit for r in found} == {True, False}
    for r in found:
        n = len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert r[1:] == (len((texts[r.doc_id] or "").encode()), n, n > 60)


def test_token_files_round_trip(spark, docs, texts):
    path, folder = token_counts.vocabulary_path(), fresh_work_path(spark, "token-files")
    token_files.write_token_files(docs, folder, path)
    found = {r.doc_id: r[1:] for r in token_files.document_offsets(token_files.read_token_files(spark, folder)).collect()}
    library, start = tokenizers.Tokenizer.from_file(path), 0
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, token_files.END_ID]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_short_and_shifted_texts_keep_most_passages(spark):
    short = "Rivers carry fine sediment down to the shallow coastal waters."
    line = " ".join(f"{a} {b}{i}" for i, (a, b) in enumerate(zip(prose(20, 300), prose(21, 300))))
    pairs = [(short, short[:42] + "mountain villages."), (line, "Well then " + line), ("é中" * 40, "é中" * 30 + "💩")]
    digests = [fingerprints.passage_digests(F.col(c)) for c in "ab"]
    shared = F.size(F.array_intersect(*digests)) / F.size(F.array_union(*digests))
    kept = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(shared).collect()]
    assert kept[0] == pytest.approx(7 / 12)  # all words up to "the" stay
    assert kept[1] > 0.7 and kept[2] > 0


def test_fingerprints_recover_what_differs(spark, texts):
    """Tables too small for the difference are replaced by larger ones until all is recovered."""
    long = " ".join(prose(30, 4000))
    pairs = [(a, b) for a in texts for b in (a, texts[0], texts[-1], (a or "")[:-20])] + [(long, long[:i] + "x" + long[i:]) for i in range(0, 9000, 90)]
    rows = spark.createDataFrame(pairs, "a string, b string").select(*(fingerprints.passage_digests(F.col(c)).alias(c) for c in "ab"))
    rows = rows.select("*", *(fingerprints.cells(F.col(c)).alias(f"{c}_table") for c in "ab"))
    differing = fingerprints.differing_digests(*(F.col(c) for c in ("a", "b", "a_table", "b_table")))
    small = fingerprints.recover(F.col("a_table"), F.col("b_table"))
    found = rows.select("a", "b", differing.alias("differing"), small.alias("small"),
                        fingerprints.likeness(F.col("a"), F.col("b"), differing).alias("near")).collect()
    assert 0 < sum(r.small is None for r in found) < len(found)
    for r in found:
        a, b = set(r.a), set(r.b)
        assert sorted(r.differing) == sorted(a ^ b) and (r.small is None or sorted(r.small) == sorted(a ^ b))
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ b", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://c", None), (5, "http://c", ""), (4, "u", "é" * 100_000)]
    folder = fresh_work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    for i, _, html in rows:
        body = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert found[i].payload == (None if found[i].record_type == "revisit" else body)


def test_damaged_archives_are_refused():
    data = b"".join(frame for frame, _ in warc.archive([warc.record(1, "u", b"abc", None, False, "2026-09-01T00:00:00Z")]))
    with pytest.raises(warc.ArchiveError):
        list(warc.read_frames(data[:-3]))
    record = next(warc.read_frames(data))
    assert warc.parse_record(record)["payload"] == b"abc"
    for broken in (record.replace(b"abc", b"abd"), record.replace(b"abc", b"ab"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)


def test_packing_respects_room_and_conflicts(docs, texts):
    rows = packing.pack_documents(docs, 1000).toPandas()
    assert rows.groupby("bin").length.sum().max() <= 1000
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    source = rows.doc_id.map(lambda i: "hot" if i % 3 else "none")
    assert not rows.assign(source=source).duplicated(["bin", "source"]).any()


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([7, 6, 3, 3, 4], "abbcd", range(5), 10) == [0, 1, 0, 2, 1]


def test_toxicity_and_domain_scores_on_held_out_rows(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    toxic = toxicity.toxicity_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert toxic.score.between(0, 1).all()
    assert toxic[toxic.toxic == 0].predicted.mean() < 0.05 and toxic[toxic.toxic == 1].predicted.mean() > 0.5
    near = lm_scoring.domain_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert near[near.quality == 0].difference.median() > near[near.quality == 1].difference.quantile(0.9)


def test_every_good_document_that_is_not_held_out_is_a_target(spark):
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    good = lm_scoring.good_documents(ids.withColumn("quality", (F.col("doc_id") % 2).cast("int")))
    counts = lm_scoring.count_chunks(*lm_scoring.in_chunks(ids.withColumn("text", F.lit("a")), good, 10_000))
    wanted = sum(i % 2 and zlib.crc32(str(i).encode()) % 4 != 2 for i in range(60_000))
    assert counts.where("gram = 0").agg(F.sum("n_target"), F.sum("n_corpus")).first() == (wanted, 60_000) and wanted > 20_000


def test_domain_scores_count_every_ngram_apart(spark, texts):
    """Random characters, made up for the test, hold far more different n-grams than ordinary prose."""
    r = random.Random(5)
    cases = [*texts, "\0a", *("".join(chr(r.randrange(32, 50_000)) for _ in range(20_000)) for _ in range(6))]
    data = [bytes(3) + re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode() for t in cases]
    models = []
    for rows in (data[::2], data):
        models.append(Counter(d[i - n:i] for d in rows for i in range(4, len(d) + 1) for n in range(1, 5)))
    total, everything = (sum(n for g, n in m.items() if len(g) == 1) for m in models)

    def loss(d, counts, scale):
        out = 0.0
        for i in range(4, len(d) + 1):
            chance = (counts[d[i - 1:i]] * scale + 0.5) / (total + 128)
            for n in range(2, 5):
                context = counts[d[i - n:i - 1]] * scale
                chance = (min(counts[d[i - n:i]] * scale, context) + 4 * chance) / (context + 4)
            out -= math.log(chance)
        return out / max(len(d) - 3, 1)

    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for chunk_bytes in (lm_scoring.CHUNK_BYTES, 1000):
        found = {f.doc_id: f[1:] for f in lm_scoring.score_documents(rows, rows.where("doc_id % 2 = 0").select("doc_id"), chunk_bytes).collect()}
        assert len(found) == len(cases)
        for i, d in enumerate(data):
            assert found[i] == pytest.approx((len(d) - 3, loss(d, models[0], 1.0), loss(d, models[1], total / everything)))


def test_scores_without_labels_or_texts(spark, docs, nothing):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    assert toxicity.drop_toxic(nothing, labels).columns == nothing.columns
    assert lm_scoring.score_documents(nothing, nothing.select("doc_id")).count() == 0
    assert lm_scoring.score_documents(docs, nothing.select("doc_id")).where("target_loss = background_loss").count() == docs.count()


def test_pipeline_stages_keep_the_columns(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() and packed.columns[0] == "doc_id"


def invented_documents():
    """Documents made up for this test: (doc_id, text, toxic), and the ids that a clean corpus keeps."""
    r = random.Random(8)
    words = ["".join(r.choices("aeioulnrst", k=6)) for _ in range(400)]
    prose = lambda: r.choices(words, k=60)
    rows, kept = [], []
    for i in range(0, 1200, 4):
        text = prose()
        if i % 5 == 0:
            text[r.randrange(60)] = "grobnak"  # stands for an insult
        else:
            kept.append(i)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
        if i % 3 == 0:
            rows.append((i + 1, "  ".join(text), int(i % 5 == 0)))
            rows.append((i + 2, " ".join([*text, "more"]), int(i % 5 == 0)))
    return rows, kept


def test_pipeline_keeps_one_of_each_clean_document(spark, tmp_path):
    rows, kept = invented_documents()
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'en' AS lang", "'web' AS source", "length(text) AS n_chars")
    for name, docs in (("full", table), ("empty", table.limit(0))):
        docs.drop("toxic").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.selectExpr("doc_id", "1 AS quality", "toxic").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").select("doc_id").collect()}
    assert {i // 4 * 4 for i in found} == set(kept) and len(found) == len(kept)
    assert not corpus_pipeline.run(spark, f"{tmp_path}/empty").count()


def test_near_copies_are_dropped_by_row(spark):
    base = [f"w{i}" for i in range(50)]
    near, other, nameless = " ".join([*base, "end"]), " ".join(f"x{i}" for i in range(50)), " ".join(f"y{i}" for i in range(50))
    rows = [(3, " ".join(base)), (7, near), (7, other), (None, near), (None, nameless), (None, nameless), (9, ""), (None, None), (9, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row long")
    found = near_dedup.drop_near_duplicates(docs.withColumn("component_id", F.col("row")))
    assert found.columns == ["doc_id", "text", "row", "component_id"]
    stays = {r.row for r in found.collect()}
    assert len(stays & {4, 5}) == 1 and stays - {4, 5} == {0, 2, 6, 7, 8}


def test_toxic_rows_go_and_every_column_stays(spark):
    rows, kept = invented_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("toxicity", F.lit("mine"))
    found = toxicity.drop_toxic(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert found.columns == ["doc_id", "text", "toxicity"] and {r.toxicity for r in found.collect()} == {"mine"}
    assert {r.doc_id // 4 * 4 for r in found.collect()} == set(kept)
