"""Near copies, token counts, packing, shards, archives and the whole pipeline."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillflow.llm import components, packing, sharding, simhash, token_counts, tokens, warc

# Texts made up for the tests.
TEXTS = [
    None,
    "",
    " \n ",
    "One",
    "two words",
    "A b c",
    "a B  c",
    "It's <|endoftext|> here, isn't it?",
    "Été, naïve. straße ÿ ß. 12 3.4!! 日本 語 \x1c a b",
    "long text of many words, again and again. " * 400,
]


def rows(spark, texts):
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER))


def roots(nodes, links):
    """The smallest node that each of ``nodes`` reaches over ``links``."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(4)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    links += [(int(a) + 300, int(b) + 300) for a, b in rng.integers(0, 80, (60, 2))]
    found = components.component_roots(spark.createDataFrame(links, "a long, b long"))
    want = roots({n for link in links for n in link if link[0] != link[1]}, links)
    assert {r["node"]: r["root"] for r in found.collect()} == want
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def bits_of(text):
    """The fingerprint by its definition, bit by bit."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints(monkeypatch):
    for block in (1 << 20, 7):
        monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
        assert [simhash.fingerprint(t) % (1 << 64) for t in TEXTS] == [bits_of(t) for t in TEXTS]


@pytest.mark.parametrize("paired", [simhash.PAIRED, 1])
def test_links_connect_what_all_pairs_connect(spark, paired):
    rng = np.random.default_rng(5)
    prints = {0, (1 << 64) - 1}
    for centre in rng.integers(0, 1 << 63, 12):
        at = int(centre)
        for _ in range(25):
            at ^= sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 4)))
            prints.add(at)
    signed = [simhash.signed(p) for p in prints]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), paired=paired)
    links = [tuple(r) for r in found.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    assert len(pairs) > 100
    assert roots(signed, links) == roots(signed, pairs)


def test_one_of_each_near_copy_stays(spark):
    docs = rows(spark, [*TEXTS, TEXTS[-1], TEXTS[4]]).withColumns({"id": F.lit("x"), "fp": F.lit(None)})
    unnamed = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    kept = simhash.keep_one_of_each(docs.union(docs.where("doc_id = 3")).union(unnamed))
    assert kept.columns == docs.columns
    # Texts without words share a fingerprint; "A b c" and "a B  c" are the same words.
    ids = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect())
    assert ids == [(False, k) for k in (0, 3, 4, 5, 7, 8, 9)] + [(True, 0)] * 2
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    texts = ["a red kettle on the stove", "nine ships left the harbour", "nine ships left the harbour"]
    docs = spark.createDataFrame([(5, t) for t in texts] + [(9, texts[1])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect())) == [(5, texts[0]), (5, texts[1])]


def test_more_fingerprints_get_longer_keys():
    cuts = [simhash.segments_for(10**k) for k in range(1, 13)]
    assert cuts == sorted(cuts) and cuts[0] == simhash.SEGMENTS < cuts[-1]
    assert all(simhash.shared_keys(10**k, cuts[k - 1], 2) < 500 for k in range(1, 13))


def test_words_encode_as_their_text_does(tokenizer):
    encoder = tokens.Encoder(tokens.tokenizer_source())
    assert encoder.by_word and encoder.by_model
    for text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_and_the_part_that_fits(name):
    source = tokens.tokenizer_source(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = tokens.Encoder(source)

    def size(raw):
        return len(encoder.whole(raw.decode())) // 4

    for text in TEXTS:
        raw = (text or "").encode()
        for limit in (0, 1, 3, 50):
            total, fits = token_counts.count_and_cut(encoder, text, limit)
            assert total == size(raw)
            assert size(raw[:fits]) <= limit
            if total <= limit:
                assert fits == len(raw)
            elif encoder.words(text or "") is not None:
                # The words that a later cut could still reach: the one cut here and the next.
                following = raw[fits:].split(None, 1)[0].decode()
                start = raw.index(following.encode(), fits)
                assert all(size(raw[:start] + following[:k].encode()) > limit for k in range(1, len(following) + 1))


def test_every_prefix_of_a_word_is_counted():
    """Made-up words that merge in many ways, contractions, marks and letters of several bytes."""
    encoder = tokens.Encoder(tokens.tokenizer_source())
    rng = np.random.default_rng(5)
    made_up = ["".join(rng.choice(list(letters), 25)) for letters in ("ab", "the", "in-ing", "été", "x1'res") for _ in range(20)]
    for word in ["Internationalisation", "they'relate", "!!'ve", "日本語のテキスト", "a" * 70, "naïve…42", *made_up]:
        counts = encoder.prefixes.counts(word)
        assert counts == [len(encoder.whole(word[:k])) // 4 for k in range(1, len(word) + 1)]
    assert encoder.prefixes.counts("e\u0301a") == []
    assert encoder.prefixes.fitting("e\u0301a", 1) == 0


def test_packed_pieces_rebuild_every_document(spark, tokenizer):
    docs = rows(spark, [*TEXTS, TEXTS[4]]).repartition(3)
    pieces = packing.pack(docs, length=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]].append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"] > 0
    for k, text in enumerate([*TEXTS, TEXTS[4]]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        parts = sorted(texts[k])
        assert b"".join(p[1] for p in parts) == np.array(ids, dtype="<u4").tobytes()
        assert {p[2] for p in parts} == {len(ids)}
    filled = []
    for number in sorted(sequences):
        at = 0
        for offset, length in sorted(sequences[number]):
            assert offset == at
            at += length
        filled.append(at)
    assert sorted(sequences) == list(range(len(filled)))
    assert set(filled[:-1]) == {64} and 0 < filled[-1] <= 64
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = np.random.default_rng(6)
    sizes = sorted(rng.integers(1, 60, 400).tolist(), reverse=True)
    left, want = [], []
    for size in sizes:
        open_shards = [(room, k) for k, room in enumerate(left) if room >= size]
        if not open_shards:
            left.append(100)
            open_shards = [(100, len(left) - 1)]
        shard = min(open_shards)[1]
        left[shard] -= size
        want.append(shard)
    placed = sharding.best_fit(sorted(Counter(sizes).items(), reverse=True), 100)
    assert [(size, shard) for size, shard, n in placed for _ in range(n)] == list(zip(sizes, want, strict=True))


@pytest.mark.parametrize("sizes", [[], [5], [90, 1, 1, 1, 1], [7] * 16, [9] * 3 + [1], list(range(1, 200)), [3] * 10**6])
def test_assigned_shards_are_near_equal(sizes):
    placed = sharding.assign(list(Counter(sizes).items()), 4)
    totals, packed = Counter({k: 0 for k in range(4)}), Counter()
    for size, shard, n in placed:
        totals[shard] += size * n
        packed[size] += n
    assert packed == Counter(sizes) and set(totals) == set(range(4))
    if len(sizes) > 10:
        assert max(totals.values()) - min(totals.values()) <= 2


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [*TEXTS, *[f"text {k}" for k in range(300)], *["hot text"] * 150]
    found = sharding.shard_rows(rows(spark, texts)).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        slots[r["shard"]].append(r["slot"])
        shards[raw].add(r["shard"])
    assert len(found) == len(texts) and set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    totals = [sum(r["size"] for r in found if r["shard"] == k) for k in range(8)]
    # The two largest groups are alone, and the others are packed by size, down to single bytes.
    assert sorted(totals)[-3] - min(totals) <= 10
    assert sharding.shard_rows(rows(spark, []).limit(0)).count() == 0


def test_losers_tree_merges_runs_of_any_number():
    rng = np.random.default_rng(7)
    for k in range(12):
        runs = [sorted((str(x), "", int(x)) for x in rng.integers(0, 30, rng.integers(0, 9))) for _ in range(k)]
        assert [r[:3] for r in warc.merged(runs)] == sorted(r for run in runs for r in run)


def test_archives_give_back_every_page_in_order(spark, monkeypatch):
    # Pages made up for the test; the payload holds the line breaks that end a record.
    large = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(k, f"http://www.b{k % 3}.example/{k}", large) for k in range(9)]
    pages += [(9, None, None), (10, "http://a.example/x\r\ny", ""), (11, "x", "small"), (12, "x", "small")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 5)
    found = [tuple(r) for r in warc.capture_index(frame).collect()]
    assert [f[:3] for f in found] == sorted(f[:3] for f in found)
    got = {f[2]: f[3:] for f in found}
    assert len(found) == len(pages)
    for number, _, html in pages:
        raw = (html or "").encode()
        revisit = html == large and number != 8
        digest = warc.hashlib.sha1(raw).hexdigest()
        assert got[number][:4] == (len(raw), digest, "revisit" if revisit else "response", 8 if revisit else None)
    assert warc.capture_index(frame.limit(0)).count() == 0


def test_a_record_is_fetched_by_its_index_entry_alone(spark, monkeypatch):
    monkeypatch.setattr(warc, "PIECE_BYTES", 50)
    noise = random.Random(1)
    # Pages made up for the test: some compress well, some hardly; one has more than 16 MiB.
    html = ["".join(chr(noise.randrange(32, 1000)) for _ in range(k * 37)) for k in range(40)] + ["big " * 5_000_000]
    frame = spark.createDataFrame([(k, f"http://a.example/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    index = warc.capture_index(frame.coalesce(2)).collect()
    assert len({r.archive for r in index}) == 2
    for r in index:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            fields, block = warc.parse_record(gzip.decompress(archive.read(r.length)))
        assert fields["WARC-Target-URI"] == f"http://a.example/{r.page_id}"
        assert block.partition(b"\r\n\r\n")[2].decode() == html[r.page_id]
    for name in {r.archive for r in index}:  # an archive as a whole is a gzip file as well
        with gzip.open(name.removeprefix("file:")) as archive:
            assert archive.read().count(b"WARC/1.1\r\n") == sum(r.archive == name for r in index)


def test_archives_are_closed_by_size(monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 100)
    batch = pa.RecordBatch.from_pydict({"value": [f"record {k}" for k in range(20)]})
    archives = [a.as_py() + b"\0" for b in warc.archives_of([batch]) for a in b.column(0)]
    assert len(archives) > 4 and max(map(len, archives)) < 150
    assert [r for a in archives for _, _, r in warc.records(a)] == [f"record {k}".encode() for k in range(20)]


def test_pages_without_a_number_and_with_huge_ones(spark):
    large = "x" * 2000
    pages = [(None, "a.b", large), (None, "a.b", large), (5, "a.b", large), (10**15, "a.b", "new"), (10**12, "a.b", "old"), (-3, "a.b", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = warc.capture_index(frame).collect()
    assert [r.page_id for r in found] == [None, None, -3, 5, 10**12, 10**15]
    assert {r.record_type for r in found} == {"response"} and [r.payload_bytes for r in found[:2]] == [2000, 2000]


def test_pipeline_keeps_columns_until_it_packs(spark, small, tokenizer):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == spark.read.parquet(f"{small}/documents.parquet").columns, name
        after = docs.count()
        assert 0 < after <= before
        before = after
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == before
