"""Credentials in text.

Three patterns always report: a value assigned to a name such as `password`, a
cloud access key, and a long hexadecimal string. What they find are labelled
examples of real formats. One probabilistic automaton per label learns those
formats, and every other long token of the corpus is scored by how well it fits.
Tokens that fit as well as the examples do are added as likely credentials.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.formats import State, infer, likelihood
from clickpaths.llm.frames import arrow_schema, map_texts, written

BASE_KINDS = ("assign", "access", "hex")
ADDED_KIND = "likely"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Other tokens long and mixed enough to be a credential.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+")
EXAMPLE_CHARS = 200


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the three patterns, by start and then kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX))
              for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long mixed tokens that overlap no span in `taken`, which is sorted by start."""
    found, at, reach = [], 0, 0
    for match in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] < match.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= match.start():
            found.append((ADDED_KIND, match.start(), match.end(), match[0]))
    return found


def fit_formats(spans: DataFrame, examples_per_kind: int) -> dict[str, tuple[State, float]]:
    """An automaton for each label, with the score that 95 % of its own examples
    reach. The examples are distinct values, the same ones on every run: those
    with the lowest hashes."""
    values = spans.select(F.inline("base")).select("kind", F.substring("value", 1, EXAMPLE_CHARS).alias("value")).distinct()
    formats = {}
    for kind in BASE_KINDS:
        rows = (values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
                .limit(examples_per_kind).collect())
        if rows:
            automaton = infer([row.value for row in rows])
            scores = sorted(likelihood(automaton, row.value) for row in rows)
            formats[kind] = automaton, max(0.0, scores[len(scores) // 20])
    return formats


def find_credentials(docs: DataFrame, examples_per_kind: int = 500, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `base` and `added`, arrays of (kind, start,
    end, value) in code points with the end exclusive.

    The automata are fitted on at most `examples_per_kind` distinct values of each
    label; every candidate of every document is scored. A null or empty text has
    no spans. Without any labelled value nothing is added. Repeated rows each get
    their own row; other columns are not read."""
    def scan(text: str) -> tuple[list[dict], list[dict]]:
        base = base_spans(text)
        return tuple([dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in spans]
                     for spans in (base, candidates(text, base)))

    span = "array<struct<kind: string, start: int, end: int, value: string>>"
    spans = written(map_texts(docs, id_column, text_column, scan, f"base {span}, candidates {span}"), "credential-spans")
    # Each automaton is small: it has at most as many states as its examples have characters.
    formats = list(fit_formats(spans, examples_per_kind).values())
    schema = spans.schema.simpleString()[7:-1].replace("candidates:", "added:")
    out = arrow_schema(schema)

    def score(batches):
        import pyarrow as pa

        fits = lambda value: any(likelihood(automaton, value) >= least for automaton, least in formats)
        for batch in batches:
            added = [[span for span in row if fits(span["value"])] for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(added, out.field(2).type)], schema=out)

    return spans.mapInArrow(score, schema)
