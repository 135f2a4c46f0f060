import re

import numpy as np
import pytest
from corpus import ODD_TEXTS, by_id, documents, rng

from clickpaths.llm import similar_documents
from clickpaths.llm.components import connected_components
from clickpaths.llm.similar_documents import least_shared, link, link_documents, pair_blocks


def plain_set(text):
    words = re.findall("[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def varied(random, words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = f"new{random.random()}"
    return " ".join(words)


def corpus():
    """Groups of copies with few to many changes, so many pairs lie near the limit."""
    random = rng()
    texts = [*ODD_TEXTS, "one two", "ONE  two", "one two three", "\x1f two"]
    for _ in range(25):
        words = [f"w{random.randrange(3000)}" for _ in range(random.choice([6, 20, 60, 200, 400]))]
        texts += [varied(random, words, random.randint(0, max(1, len(words) // 18))) for _ in range(random.choice([1, 2, 12]))]
    words = [f"w{i}" for i in range(120)]
    texts += [varied(random, words, random.randint(1, 4)) for _ in range(80)] + [" ".join(words[:n]) for n in range(5, 120, 3)]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize("group_bytes", [32_000_000, 20_000])
def test_equals_comparing_all_pairs(spark, group_bytes):
    texts = corpus()
    found = by_id(link_documents(documents(spark, texts, component="taken", node="taken").repartition(6), group_bytes=group_bytes))
    sets = [plain_set(text) for text in texts]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == plain_components(sets)


def test_members_of_a_large_group_meet_in_small_tasks(spark):
    members = spark.createDataFrame([(i, i // 100, b"x" * 80) for i in range(103)], "doc_id bigint, component bigint, codes binary")
    pairs, split = pair_blocks(members, 2000)
    tasks = {}
    for r in pairs.collect():
        tasks.setdefault((r.component, r.low, r.high), set()).add(r.doc_id)
    assert split and max(map(len, tasks.values())) < 80 and tasks[1, 0, 0] == {100, 101, 102}
    assert {(a, b) for t in tasks.values() for a in t for b in t} >= {(a, b) for a in range(100) for b in range(100)}


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (2, "A b"), (9, None)], "doc_id bigint, text string")
    rows = [(r.doc_id, r.component_id) for r in link_documents(docs).collect()]
    assert sorted(rows, key=str) == [(2, 2), (4, 2), (4, 2), (9, 9), (None, None)]
    assert link_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_link_on_random_sets(seed):
    random = np.random.default_rng(seed)
    base = random.integers(0, 2**60, 40, dtype=np.uint64)
    sets = [np.unique(np.concatenate([random.choice(base, random.integers(20, 40), False),
                                      random.integers(0, 2**60, random.integers(0, 6), dtype=np.uint64)])) for _ in range(60)]
    label = link(sets, 75)
    plain = np.array(plain_components([set(s.tolist()) for s in sets]))
    assert ((label[:, None] == label) == (plain[:, None] == plain)).all()


def test_copies_that_changed_too_much_need_no_comparison(monkeypatch):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**60, 200, dtype=np.uint64)
    # Made-up copies: each has lost up to half of the common n-grams for some of its own.
    lost = random.integers(0, 100, 1500)
    sets = [np.append(random.choice(base, 200 - n, False), random.integers(0, 2**60, n, dtype=np.uint64)) for n in lost]
    calls = []
    monkeypatch.setattr(similar_documents, "least_shared", lambda *args: calls.append(1) or least_shared(*args))
    label = link(sets, 75)
    single = np.bincount(label, minlength=len(sets)) == 1
    assert single[lost > 60].sum() > 500 and (label[lost < 10] == label[lost.argmin()]).all()
    assert len(calls) < 300


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 150), 100), 300: 200}
