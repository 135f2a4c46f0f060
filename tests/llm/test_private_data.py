"""Personal data is found as the plain patterns find it. All numbers and
addresses here are made up for the tests."""

import re

from corpus import ODD_TEXTS, by_id, documents, rng

from clickpaths.llm.private_data import BASE_KINDS, find_private_data, luhn, mod97, private_spans


def plain_spans(text):
    """The four base kinds by their patterns alone."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in rules.items()
            for m in re.finditer(pattern, text) if holds(m.group())]


def test_equals_the_plain_patterns_on_random_text():
    random = rng()
    parts = ["a@b.c", "@", ".", "x.y@z", "1.2.3.4", "255.256.1.1", "4111 1111 1111 1111", "4111111111111111", "+", "-", " ",
             "+1 (017) 555-7713", "7", "00", "(", "a", "%", "é", "\n", "@b-.c.d"]
    for _ in range(3000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 12)))
        assert [s[:3] for s in private_spans(text) if s[0] in BASE_KINDS] == plain_spans(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_context_adds_only_what_it_supports():
    kinds = lambda text: [s[0] for s in private_spans(text)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00 OK") == ["iban"]
    assert kinds("her phone: 212 555 0187") == ["local_phone"]
    assert kinds("part 212 555 0187") == []
    assert kinds("ssn 078-05-1120") == ["ssn"] and kinds("ref 078-05-1120") == []


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, [*ODD_TEXTS, "9" * 200_000, "a" * 200_000 + "@"], spans="taken")
    found = by_id(find_private_data(docs.union(docs.limit(0))))
    assert len(found) == len(ODD_TEXTS) + 2
    assert all(row.spans == [] for row in found.values())
    assert find_private_data(docs.limit(0)).count() == 0
