import zlib

import numpy as np
import pytest
from corpus import ODD_TEXTS, by_id, documents, rng, sentence
from tokenizers import Tokenizer

from clickpaths.llm.packing import pack_documents, plan_sequences
from clickpaths.llm.token_files import pack, read_token_files, unpack, write_token_files
from clickpaths.llm.tokens import default_tokenizer, encoder

TEXTS = [*ODD_TEXTS, "It's DON'T, we'll. A.B,c.. 3.14", "<|endoftext|>. x<|startoftext|>,", "ΑΣ. Σ, é ́x ǅ. \x1c.\x85a b",
         "a\tb\rc  d\n\ne", ",.", ".", "İstanbul, ŒUVRE."]


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def corpus():
    random = rng()
    texts = TEXTS + [sentence(random, random.choice([3, 300, 900, 1500, 5000])) + "." for _ in range(80)]
    random.shuffle(texts)
    return texts


def test_word_lookup_equals_the_tokenizer():
    encode = encoder(default_tokenizer())
    for text in corpus():
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == plain_ids(text), text


def test_endings_special_tokens_and_accents_keep_their_ids():
    texts = ["foo<|endoftext|>", "<|endoftext|>!!", "x<|endoftext|>y..", "don't''", "l'été'", "ÉTÉ&&&", "µm", "ªº", "ß.", "á!",
             "1,000.", "½.", "''s", "it's.'s", "A'S!", "İx", "ΣΑΣ.", "x'!s", "foo.>", "a\u00a0b.", "e\u0301.", "가", "x_y_", "ſt."]
    encode = encoder(default_tokenizer())
    for text in [*texts, " ".join(texts)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text), text


def test_packed_numbers_round_trip():
    random = np.random.default_rng(3)
    for n in range(40):
        numbers = random.integers(0, 2 ** random.integers(1, 33, n), dtype=np.uint64).astype(np.uint32)
        assert unpack(*pack(numbers), n).tolist() == numbers.tolist()


def test_token_files_round_trip(spark, tmp_path):
    texts = corpus()
    docs = documents(spark, texts, ids="taken", part="taken").repartition(5)
    write_token_files(docs, f"{tmp_path}/files")
    found, start = by_id(read_token_files(spark, f"{tmp_path}/files")), 0
    for i, text in enumerate(texts):
        ids = [*plain_ids(text), 2]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_piece(spark):
    texts = corpus()
    rows = pack_documents(documents(spark, texts, length="taken", rank="taken").repartition(5)).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in enumerate(texts):
        ids = np.array([*plain_ids(text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            row, own = pieces.pop((i, piece)), ids[start:start + 2048]
            assert (row.start, row.length, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not pieces
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
    assert pack_documents(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_close_to_the_least_number(seed):
    random = np.random.default_rng(seed)
    counts = np.zeros(2049, np.int64)
    np.add.at(counts, np.minimum(2048, 1 + random.lognormal(6.3, 1, 20_000).astype(int)), random.integers(1, 4, 20_000))
    plan = plan_sequences(counts, 2048)
    used = np.zeros_like(counts)
    for times, lengths in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    least = -(-int(counts @ np.arange(2049)) // 2048)
    assert sum(times for times, _ in plan) <= max(least * 1.001 + 1, counts[1025:].sum())
