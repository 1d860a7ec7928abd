"""Mixing, sharding, token files, archives, embeddings and toxicity on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keystep.llm import embedding_dedup, queries
from keystep.llm.components import connected_components
from keystep.llm.embedding_dedup import near_duplicate_groups
from keystep.llm.mixing import mix_sources, repetition_rates
from keystep.llm.sharding import assign_shards, read_shards, write_shards
from keystep.llm.token_files import WordEncoder, default_tokenizer_file, read_token_files, token_offsets, write_token_files
from keystep.llm.toxicity import ClauseScorer, ToxicityModel, drop_toxic, score_toxicity, train_toxicity
from keystep.llm.warc import read_warc, write_warc

DOCS = "doc_id bigint, text string, source string, copy int, part int"


def documents(spark, n: int = 3000):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", i, 0) for i in range(n)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)


def test_mix_reaches_target_shares(spark):
    docs = documents(spark)
    mixed = mix_sources(docs, {"big": 1, "small": 3, "absent": 5}, size=2.0).cache()
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.collect())
    assert None not in counts
    # A share is taken of all weights that documents have.
    assert abs(counts["small"] - 4500) < 5 * 4500**0.5 and abs(counts["big"] - 1500) < 5 * 1500**0.5
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'small'").collect()).values())
    for k in range(10, 21):  # 300 documents, 15 copies on average
        expected = 300 * math.exp(k * math.log(15) - 15 - math.lgamma(k + 1))
        assert abs(copies[k] - expected) < 5 * expected**0.5
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order[:-1], order[1:])[0, 1]) < 0.1
    assert sorted(map(str, mix_sources(docs, {"big": 1, "small": 3}, size=2.0).collect())) == sorted(map(str, mixed.collect()))


def test_mix_edge_cases(spark):
    docs = documents(spark, 40)
    assert mix_sources(docs.limit(0)).count() == 0
    rates = {r.source: r.rate for r in repetition_rates(docs, smoothing=0.0).collect()}
    assert rates == pytest.approx({"big": 41 / 3 / 36, "small": 41 / 3 / 4, None: 41 / 3})
    assert abs(mix_sources(docs, {None: 1.0}, size=20.0).count() - 820) < 150  # a mean over 256
    with pytest.raises(ValueError):
        mix_sources(docs, {"absent": 1.0})


def test_mix_draws_for_each_text(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(1000)], "doc_id bigint, text string, source string")
    mixed = Counter(r.text for r in mix_sources(docs).collect())
    assert abs(len(mixed) - 632) < 80 and abs(sum(mixed.values()) - 1000) < 160


def test_sharded_documents_keep_all_columns(spark, sf0001, monkeypatch):
    paths = []
    monkeypatch.setattr(queries, "write_shards", lambda docs, path, shards: (paths.append(path), write_shards(docs, path, shards)))
    assert queries.sharded_documents(spark, sf0001).count() > 0
    assert {"doc_id", "text", "lang", "source", "n_chars"} <= {*read_shards(spark, paths[0]).columns}


def test_shards(spark, scratch):
    docs = documents(spark).withColumnRenamed("part", "Slot")
    write_shards(docs, f"{scratch}/a", 7, bucket_bytes=1000)
    rows = read_shards(spark, f"{scratch}/a").collect()
    assert len(rows) == 3001 and sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in docs.collect())
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert len(by_shard) == 7 and max(map(len, by_shard.values())) < 550
    for own in by_shard.values():
        own.sort(key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(np.corrcoef([r.slot for r in own], [r.doc_id or 0 for r in own])[0, 1]) < 0.25
    write_shards(docs.repartition(5), f"{scratch}/b", 7, bucket_bytes=1000)
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in read_shards(spark, f"{scratch}/b").collect()}
    grown = docs.selectExpr("xxhash64(doc_id) AS k").select(assign_shards("k", 7).alias("a"), assign_shards("k", 8).alias("b")).collect()
    assert all(a == b or b == 7 for a, b in grown) and 250 < sum(a != b for a, b in grown) < 500
    write_shards(docs.limit(0), f"{scratch}/empty", 7)
    with pytest.raises(FileExistsError):
        write_shards(docs, f"{scratch}/a", 7)


TEXTS = [None, "", " ", "  two  spaces ", "a\n b\n\nc", "it's 'quoted', isn't it?", "Größe naïve ñandú 漢字 emoji 🎉 x", "tab\tand \x85 odd　space", "<|endoftext|> x<|endoftext|>", "x" * 5000, "end \n", "ªº²³½ ١٢ ǅ"]


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = default_tokenizer_file()
    whole, words = Tokenizer.from_file(path), WordEncoder(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    pieces = ["the", "Réo", "st.", ",", " ", "\n", "'ll", "42", "ß", "  ", "\t", "x-y", "$$", "\r", "<|endoftext|>", "\xa0", "​", "The"]
    for text in [t or "" for t in TEXTS] + [rng.choice(["", " "]).join(rng.choices(pieces, k=30)) for _ in range(500)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_encoder_takes_long_lists_of_lines():
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_file(default_tokenizer_file()), WordEncoder(open(default_tokenizer_file(), encoding="utf-8").read())
    rng = random.Random(6)
    pieces = ["a1", "b", "7", "", "x\t", "\ty", "end.", "...", "\r", "two words", "é!"]
    texts = ["\n".join(map(str, range(100_000))), "\n\n".join("ab" * 20_000), *("\n".join(rng.choices(pieces, k=12)) for _ in range(300))]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_place_documents_where_they_lie(spark, scratch):
    docs = spark.createDataFrame([(i % 50, f"text {i} " * (1 + i % 7), "a", 0, 0) for i in range(1000)], DOCS)
    mixed = mix_sources(docs, size=3.0).repartition(4, "text").sortWithinPartitions(F.xxhash64("text"))
    for name, keep_order in (("sorted", False), ("mixed", True)):
        write_token_files(mixed, f"{scratch}/{name}", default_tokenizer_file(), keep_order=keep_order)
        files = read_token_files(spark, f"{scratch}/{name}")
        rows = sorted(files.collect(), key=lambda r: (r.part, r.place))
        stream = np.array([i for r in rows for i in r.tokens], "<u4")
        ids = [r.doc_id for r in rows]
        assert len(ids) == mixed.count() and (ids == sorted(ids)) is not keep_order
        placed = sorted(token_offsets(files).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in placed] == ids
        for r in placed:
            assert zlib.crc32(stream[r.start : r.start + r.n_tokens].tobytes()) == r.ids_crc32
    write_token_files(mix_sources(docs, size=3.0), f"{scratch}/shuffled", default_tokenizer_file(), keep_order=True)
    ids = [r.doc_id for r in sorted(read_token_files(spark, f"{scratch}/shuffled").collect(), key=lambda r: (r.part, r.place))]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 0.06 * len(ids)  # 0.02 by chance


@pytest.mark.parametrize("change", ["splitter", "normalizer", "added token"])
def test_other_tokenizers_encode_whole_texts(change):
    from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

    whole = Tokenizer.from_file(default_tokenizer_file())
    if change == "splitter":  # words of three letters at most
        split = pre_tokenizers.Split(Regex(r" ?\w{1,3}| ?[^\s\w]+[\r\n]*|\s+"), "isolated")
        whole.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    elif change == "normalizer":
        whole.normalizer = normalizers.Lowercase()
    else:
        whole.add_tokens(["rest"])
    words = WordEncoder(whole.to_str())
    for text in ["One ends here.\nThe rest follows.\n\nInteresting, BIG words.\n", "The rest."]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = random.Random(1).sample(range(-50, 1000), len(TEXTS) * 20)
    docs = [(i, TEXTS[n % len(TEXTS)], "s", 1, 2) for n, i in enumerate(ids)]
    write_token_files(spark.createDataFrame(docs, DOCS), f"{scratch}/t", default_tokenizer_file())
    tokens = read_token_files(spark, f"{scratch}/t")
    want, start = {}, 0
    for d in sorted(docs):
        encoded = [*tokenizer.encode(d[1] or "", add_special_tokens=False).ids, 0]
        want[d[0]] = (start, len(encoded), zlib.crc32(np.array(encoded, "<u4").tobytes()))
        start += len(encoded)
    assert {r[0]: tuple(r)[1:] for r in token_offsets(tokens).collect()} == want
    one = tokens.where(f"doc_id = {ids[5]}")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id" in one._jdf.queryExecution().toString() and one.count() == 1
    again = spark.createDataFrame([*docs, *docs[:9], (None, "x", None, None, None)], DOCS)
    write_token_files(again, f"{scratch}/u", default_tokenizer_file())
    found = sorted((r.start, r.n_tokens) for r in token_offsets(read_token_files(spark, f"{scratch}/u")).collect())
    assert len(found) == len(docs) + 10 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:]))
    write_token_files(again.limit(0), f"{scratch}/v", default_tokenizer_file())
    assert token_offsets(read_token_files(spark, f"{scratch}/v")).count() == 0


def test_archives_round_trip(spark, scratch):
    large, larger = "ä" * 500, "<p>\r\n\r\nWARC/1.1\r\n" * 90_000
    pages = [(1, "http://a/?x=1\r\nWARC-Type: none", large), (2, None, large), (3, "u", None), (4, "u", ""), (5, "u", "x" * 999), (6, "u", "x" * 999), (7, "u", larger), (9, "u", large), (8, "u", larger), (None, "u", large), (9, "u", large)]
    df = spark.createDataFrame([(*p, "extra", b"") for p in pages], "page_id bigint, url string, html string, sha1 string, latest binary")
    got = sorted((int(r.record_id or 0), r.record_type, int(r.refers_to or 0), r.payload_digest, r.payload_bytes) for r in read_warc(write_warc(df, f"{scratch}/w")).collect())
    latest = {large: 9, larger: 8}
    want = []
    for page_id, _, html in pages:
        data, other = (html or "").encode(), latest.get(html)
        revisit = page_id is not None and other is not None and page_id != other
        want.append((page_id or 0, "revisit" if revisit else "response", other if revisit else 0, hashlib.sha1(data).hexdigest(), len(data)))
    assert got == sorted(want)
    payloads = [r.payload for r in read_warc(write_warc(df, f"{scratch}/x")).where("record_id = '8'").collect()]
    assert [bytes(p).decode() for p in payloads] == [larger]
    assert read_warc(write_warc(df.limit(0), f"{scratch}/empty")).count() == 0


def test_damaged_archive_is_refused(spark, scratch):
    import gzip

    df = spark.createDataFrame([(1, "u", "some text")], "page_id bigint, url string, html string")
    archives = write_warc(df, f"{scratch}/w")
    path = archives.first().path.removeprefix("file:")
    with open(path, "rb") as f:
        record = gzip.decompress(f.read())
    with open(path, "wb") as f:
        f.write(gzip.compress(record.replace(b"some text", b"some test")))
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_warc(archives).collect()


def vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    rows = []
    for label in (0, 1, None):
        centres = rng.normal(size=(60, 16))
        for c, n in zip(centres, [150, 40, 12, *[1] * 50, *[3] * 7]):
            rows += [((c + rng.normal(scale=0.1, size=16)).tolist(), label) for _ in range(n)]
    rows += [([float("nan")] * 16, 0), ([0.0] * 16, 0), (None, 0), ([None] * 16, 0), ([1.0], 0), ([], 1), ([float("inf")] * 16, 1)] + [rows[3]] * 50
    return [(int(i), v, label, 0) for i, (v, label) in zip(rng.permutation(len(rows)) * 3, rows)]


@pytest.mark.parametrize("slice_rows", [4096, 32])
def test_near_duplicate_embeddings(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", slice_rows)
    rows = vectors()
    ok = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and 0 < sum(x * x for x in r[1]) < math.inf]
    x, label, ids = np.array([r[1] for r in ok]), np.array([r[2] for r in ok]), np.array([r[0] for r in ok])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    links = dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))
    groups = ids.copy()
    for _ in range(20):
        groups = np.where(near, groups, ids.max() + 1).min(axis=1)
    groups = dict(zip(ids.tolist(), groups.tolist()))
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, hash int"), 0.93, codes=6).collect()
    assert len(found) == len(rows)
    assert all(r.n_links <= links.get(r.vec_id, 0) and r.kept == (r.vec_id == r.component_id) for r in found)
    assert sum(r.n_links for r in found) >= 0.98 * sum(links.values()) > 0
    assert sum(r.component_id == groups.get(r.vec_id, r.vec_id) for r in found) >= 0.98 * len(rows)


@pytest.mark.parametrize("hot", [0, 1500])
def test_rare_near_duplicates_are_found(spark, hot):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    single, first, near = unit(rng.normal(size=(2500, 32))), unit(rng.normal(size=(200, 32))), rng.normal(size=(200, 32))
    near = 0.94 * first + (1 - 0.94**2) ** 0.5 * unit(near - (near * first).sum(axis=1, keepdims=True) * first)
    group = unit(single[:1] + 0.003 * rng.normal(size=(hot, 32)))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([first, near, single, group]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93, sample_queries=4000 if hot else 40)
    groups = {r.vec_id: r.component_id for r in found.collect()}
    assert sum(groups[200 + i] == i for i in range(200)) >= 0.95 * 200


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist(), 0) for i in range(100)]
    rows += [(200 + i, v, 0) for i, v in enumerate([[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [-3.0, 1.0, 0.0], [2.0], [5.0], [-1.0], [1.0, 0.0]])]
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93).collect()
    assert {r.vec_id: r.component_id for r in found if r.vec_id >= 200} == {200: 200, 201: 200, 202: 202, 203: 203, 204: 203, 205: 205, 206: 206}


def test_visits_before_a_cell_follow_the_traversal():
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    codebooks = tuple(embedding_dedup.train_codebook(half, codes) for half, codes in ((vectors[:, :4], 9), (vectors[:, 4:], 11)))
    order = embedding_dedup.traversal(vectors, codebooks, 99)
    assert (np.sort(order, axis=1) == np.arange(99)).all()
    assert (embedding_dedup.traversal(vectors, codebooks, 7) == order[:, :7]).all()
    for n in (0, 1, 50, 98):
        assert (embedding_dedup.visits_before(vectors, codebooks, order[:, n]) == n).all()


def test_finer_grid_finds_the_links(spark):
    # made-up vectors, each with a partner at a cosine of about 0.95
    rng = np.random.default_rng(1)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(rng.normal(size=(1500, 16)))
    second = unit(first + 0.32 * unit(rng.normal(size=first.shape)))
    vectors = np.concatenate([first, second])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), 0.93, cell_rows=3)
    want = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in found.collect()}
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.98 * want.sum() > 1000


def test_no_valid_embeddings(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in near_duplicate_groups(spark.createDataFrame([(4, None, 1)], schema)).collect()] == [(4, 0, 4, True)]


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(100, 164)]
    star = [(5, i) for i in range(10, 60)] + [(5, 5), (None, 5)]
    found = connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 100) for i in range(101, 165)} | {(i, 5) for i in range(10, 60)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def labelled(spark, n: int = 1500):
    """Made-up documents; toxic ones call somebody one of two invented insults."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        clauses = [" ".join(rng.choices(words, k=rng.randint(3, 9))) for _ in range(rng.randint(1, 30))]
        if toxic := i % 6 == 0:
            clauses[rng.randrange(len(clauses))] += f" you {rng.choice(['vrumpel', 'zork' + rng.choice(words)])} {rng.choice(words)}"
        rows.append((i, ". ".join(clauses), "", 0, 0, int(toxic)))
    return spark.createDataFrame(rows, f"{DOCS}, toxic int")


def test_held_out_toxicity(spark):
    rows = labelled(spark)
    docs, labels = rows.drop("toxic"), rows.select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where("doc_id % 5 != 0"), max_documents=1000)
    scores = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [r for r in labels.where("doc_id % 5 = 0").collect()]
    assert sum(scores[r.doc_id].predicted == r.toxic for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert drop_toxic(docs, model).count() == sum(not r.predicted for r in scores.values())


def test_grammar_scores_clauses():
    score = ClauseScorer(ToxicityModel()).score
    assert score("You are an idiot.") > 0.5 > score("You are kind.")
    assert score("I will kill you.") > score("You are an idiot.")
    assert score("You are not an idiot.") < score("You are an idiot.")
    assert score("They said you are no idiot.") < score("You are not an idiot.")
    assert score("Not now. You are an idiot.") == score("You are an idiot.")  # negated in another clause
    assert score(None) == score("") == score("pidiot") < 0.5


def test_toxicity_without_labels(spark):
    docs = labelled(spark, 30)
    model = train_toxicity(docs, docs.select("doc_id", "toxic").limit(0))
    assert model == ToxicityModel()
    odd = spark.createDataFrame([(1, None, "", 0, 0), (None, "You idiot!", "", 0, 0)], DOCS)
    assert {r.doc_id: r.predicted for r in score_toxicity(odd, model).collect()} == {1: 0, None: 1}
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert [r.doc_id for r in drop_toxic(odd, model).collect()] == [1]


def test_long_texts_of_insults_take_linear_time():
    score, insult = ClauseScorer(ToxicityModel()).features, "You are an idiot. Nice day, they said! "  # made up for the test
    start = time.monotonic()
    assert score(insult * 25_000) == pytest.approx(25_000 * score(insult))
    assert time.monotonic() - start < 20


def test_negation_reaches_no_further_than_its_clause():
    # made-up sentences for the test
    score = ClauseScorer(ToxicityModel()).score
    assert score("You are not kind, you idiot") > 0.5 > max(map(score, ("You are not an idiot", "idiot")))


def test_word_order_decides_what_a_clause_means():
    # made-up sentences for the test
    score = ClauseScorer(ToxicityModel()).score
    insult, threat, nothing = score("You are an idiot"), score("I will kill you"), score("")
    for same in ("You idiot never listen", "You are not kind but an idiot", "It is not now you idiot"):
        assert score(same) == insult
    for same in ("We will never rest and kill you", "You will kill the lights", "The cold can kill you", "They said he is no idiot"):
        assert score(same) == nothing
    for same in ("Ich werde dich umbringen", "Je vais te tuer", "Te voy a matar", "Ich bringe dich um"):
        assert score(same) == threat
    assert nothing < score("You are not an idiot") < score("He said you are an idiot") < insult < threat
    assert score("You are an idiot they said") == insult
