"""URL filter: host rules first, then a weighted vocabulary searched with an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from grainmart.llm.columns import let
from grainmart.llm.url_terms import VOCABULARY, Term

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for a host with all its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null. Meant for short lists of rules."""
    fits = [(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
             F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda rest, fit: F.when(fit[0], fit[1]).otherwise(rest), reversed(fits), none)


def terms(url: Column, vocabulary: dict[str, Term] = VOCABULARY) -> Column:
    """Distinct terms of the vocabulary in a URL, in order of the alphabet; null has none.

    A term counts only between characters that are no letters or digits.
    """

    @F.arrow_udf("array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def found(url: str) -> list[str]:
            padded = f" {url.lower()} "
            return sorted({term for end, term in automaton.iter(padded)
                           if not padded[end + 1].isalnum() and not padded[end - len(term)].isalnum()})

        for urls in batches:
            yield pa.array([found(url) if url else [] for url in urls.to_pylist()], pa.list_(pa.string()))

    return search(url) if vocabulary else F.array().cast("array<string>")


def weight(found: Column, vocabulary: dict[str, Term] = VOCABULARY) -> Column:
    """Weight of the found terms of the heaviest subject; forms of one term count once. A URL is rejected from 1 on."""
    if not vocabulary:
        return F.lit(0.0)
    known = F.create_map(*[x for spelling, term in vocabulary.items() for x in (F.lit(spelling), F.struct(*map(F.lit, term)))])

    def heaviest(distinct: Column) -> Column:
        sums = [F.aggregate(F.filter(distinct, lambda term: term["col1"] == subject), F.lit(0.0), lambda total, term: total + term["col3"])
                for subject in sorted({term.subject for term in vocabulary.values()})]
        return F.array_max(F.array(*sums))

    return F.when(F.size(found) > 0, let(F.array_distinct(F.transform(found, lambda spelling: known[spelling])), heaviest)).otherwise(0.0)
