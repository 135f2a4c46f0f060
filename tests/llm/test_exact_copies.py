import hashlib
import string

from corpus import ODD_TEXTS, by_id, documents, rng, sentence

from clickpaths.llm import exact_copies
from clickpaths.llm.exact_copies import drop_copies, group_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_equal_texts(spark):
    random = rng()
    long = ". ".join(sentence(random, 12) for _ in range(500))
    texts = [*ODD_TEXTS, long, long.upper(), long + " ", "É b", "é b", "É B", *["same"] * 500, long.swapcase(), long]
    found = by_id(group_copies(documents(spark, texts, recipe="taken", row="taken")))
    normal = [(text or "").translate(LOWER) for text in texts]
    for i, text in enumerate(normal):
        same = [j for j, other in enumerate(normal) if other == text]
        assert found[i].asDict() == {"doc_id": i, "keep_id": same[-1], "group_size": len(same), "kept": i == same[-1],
                                     "text_sha256": hashlib.sha256(text.encode()).hexdigest()}


def test_identifiers_shared_by_chunks_are_told_apart(spark, monkeypatch):
    # One byte stands for many chunks here, so most identifiers must be whole digests. Groups of two count as large.
    monkeypatch.setattr(exact_copies, "LARGE_GROUP", 2)
    texts = [f"text {i % 400}" for i in range(700)]
    rows = exact_copies.chunk_digests(documents(spark, texts))
    assert len(exact_copies.shared_identifiers(rows, 1)) > 50 and exact_copies.shared_identifiers(rows) == []
    found = by_id(group_copies(documents(spark, texts), id_bytes=1))
    assert {i: (row.keep_id, row.group_size) for i, row in found.items()} == {
        i: (i % 400 + 400, 2) if i % 400 < 300 else (i, 1) for i in range(700)}


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    rows = group_copies(docs).collect()
    assert sorted((r.keep_id or 0, r.kept) for r in rows) == [(0, True), (1, False), (1, False), (1, True)]
    assert sorted(drop_copies(docs).collect(), key=str) == [(1, "a"), (None, "b")]
    more = spark.createDataFrame([(1, "a", 1), (2, "A", 2), (3, "b", 3), (3, "b", 3), (3, "c", 4)], "doc_id bigint, text string, repeats int")
    assert sorted(drop_copies(more).collect()) == [(2, "A", 2), (3, "b", 3), (3, "c", 4)]
    assert group_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = group_copies(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
