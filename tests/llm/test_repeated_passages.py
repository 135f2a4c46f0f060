import hashlib
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from corpus import ODD_TEXTS, by_id, documents, rng, sentence
from pyspark.sql import functions as F

from clickpaths.llm import repeated_passages
from clickpaths.llm.repeated_passages import SORTED_BYTES, compare_regions, find_repeated_passages
from clickpaths.llm.suffixes import eight_bytes, repeated_starts, sort_suffixes


def plain(texts, length):
    """Spans and remaining bytes by counting every stretch."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        n_spans = sum(g and not before for before, g in zip(b"\0" + bytes(gone), gone, strict=False))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), n_spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("kind", [b"ab", b"a", b"abcdefgh", bytes(range(256))])
def test_suffixes_are_sorted(kind):
    random = rng()
    for n in [0, 1, 2, 3, 50, 700]:
        text = np.frombuffer(bytes(random.choice(kind) for _ in range(n)), np.uint8)
        words, raw = eight_bytes(text, 1000), text.tobytes()
        for share in (1, 0.3, 0.02):
            wanted = np.array([random.random() < share for _ in range(n)], bool)
            assert sort_suffixes(text, wanted, words, 1000).tolist() == sorted(np.flatnonzero(wanted), key=lambda i: raw[i:])


def test_repeated_starts_at_any_depth():
    random = rng()
    raw = bytes(random.choice(b"ab") for _ in range(3000)) * 2
    text, wanted = np.frombuffer(raw, np.uint8), np.arange(6000) <= 6000 - 12
    seen = Counter(raw[i:i + 12] for i in range(6000 - 11))
    assert repeated_starts(text, wanted, 12).tolist() == [i <= 5988 and seen[raw[i:i + 12]] > 1 for i in range(6000)]


@pytest.mark.parametrize(("length", "many_runs"), [(40, 1000), (400, 1000), (40, 2), (400, 2)])
def test_equals_counting_every_stretch(spark, length, many_runs):
    random = rng()
    passages = [sentence(random, n) for n in (length // 8, length // 5, length // 4, length // 3, length)] + ["ab" * length, "é" * length]
    texts = [*ODD_TEXTS, "a" * (length - 1), "a" * length, "same " * 100, "same " * 100, "short", "short"]
    for _ in range(90):
        parts = [random.choice(passages) if random.random() < 0.5 else f"{random.random()} {sentence(random, 30)}" for _ in range(random.randint(1, 4))]
        texts.append(" ".join(part[random.choice([0, 0, 1, 9]):] for part in parts))
    found = by_id(find_repeated_passages(documents(spark, texts, key="taken", runs="taken").repartition(5), length, many_runs=many_runs))
    result = [(r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in (found[i] for i in range(len(texts)))]
    assert result == plain(texts, length)


def test_edges_of_a_very_common_passage_are_not_sorted_in_one_task(spark, monkeypatch):
    random, gathered, gather = rng(), [], repeated_passages.gather_regions
    monkeypatch.setattr(repeated_passages, "gather_regions", lambda *args: gathered.append(gather(*args)) or gathered[0])
    passage = sentence(random, 200)
    own = [f"{random.random()} {sentence(random, 60)} {random.random()} " for _ in range(1500)]
    found = find_repeated_passages(documents(spark, [text + passage for text in own])).collect()
    assert all(r.spans[-1].end == r.n_bytes and r.spans[-1].start <= len(own[r.doc_id].encode()) for r in found)
    largest = gathered[0].groupBy("bucket").agg(F.sum(F.octet_length("bytes")).alias("n")).agg(F.max("n")).first()[0]
    assert (largest or 0) < 400_000


def test_no_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "x" * 500), (1, "y z" * 200), (1, "y z" * 200)], "doc_id bigint, text string")
    assert find_repeated_passages(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.spans[0].end) for r in find_repeated_passages(docs).collect()) == [(0, 500), (1, 600), (1, 600)]


def test_memory_of_one_sorted_bucket():
    """Executors run several Python workers beside a full heap."""
    noise = np.random.default_rng(4).integers(0, 256, SORTED_BYTES - 1000, dtype=np.uint8).tobytes()
    data = noise + noise[:1000]
    regions = pd.DataFrame({"key": [b"k"], "start": [0], "end": [len(data) - 400], "bytes": [data]})
    tracemalloc.start()
    found = compare_regions(regions, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[["start", "end"]].values.tolist() == [[0, 600], [SORTED_BYTES - 1000, SORTED_BYTES - 400]]
    assert peak < 200_000_000, peak
