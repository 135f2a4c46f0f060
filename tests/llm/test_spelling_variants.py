"""Spelling variants equal those found by comparing all pairs of words."""

import re
from collections import Counter

from corpus import ODD_TEXTS, documents, rng

from clickpaths.llm.spelling_variants import changed_codes, code, group_spellings, reduce_letters


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_groups(texts):
    lower = lambda word: "".join(c.lower() if c < "\x80" else c for c in word)
    counts = Counter(lower(word) for text in texts for word in re.findall("[A-Za-z\u00C0-\u00FF]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if differ_by_one(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


def test_equals_comparing_all_pairs(spark):
    random = rng()
    words = ["".join(random.choice("abé") for _ in range(random.randint(5, 9))) for _ in range(250)]
    texts = [*ODD_TEXTS, *[" ".join([word] * random.choice([1, 4, 5, 9, 30, 160, 900])) for word in words], "É-Étoile étoile ÉTOILE " * 5]
    # A chain of ever more usual forms.
    texts += ["colours " * 5, "colour " * 25, "colors " * 24, "color1 colon color " * 9, "colouur " * 4, "colou " * 9, "coloured " * 125, "coloures " * 624]
    found = group_spellings(documents(spark, texts, word="taken")).collect()
    assert len(found) > 100 and {tuple(row) for row in found} == plain_groups(texts)
    assert any(row.form and row.root != row.form for row in found)


def test_codes_of_changed_words():
    word = reduce_letters("straße")
    codes = set(changed_codes(word).tolist())
    for other in ("straße", "strae", "traße", "straß", "stratße", "xstraße", "straßex", "struße"):
        assert code(reduce_letters(other)) % 2**64 in codes
    assert code(reduce_letters("trae")) not in codes


def test_very_long_words_and_no_rows(spark):
    long = "ab" * 50_000
    texts = [f"{long} {long}c" for _ in range(5)] + ["x" + long] * 25
    found = {row.word[0] + row.word[-1]: row for row in group_spellings(documents(spark, texts)).collect()}
    assert {name: (row.n_near, row.form is not None) for name, row in found.items()} == {"ab": (2, True), "ac": (1, False), "xb": (1, False)}
    assert group_spellings(documents(spark, texts).limit(0)).count() == 0
