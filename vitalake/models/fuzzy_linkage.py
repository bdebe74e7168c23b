"""Probabilistic linkage of fatal stays to death certificates, with unsupervised match weights.

A stay matches its certificate, if it has one, under one of a fixed set of agreement patterns, such
as 'exact' or 'date_adjacent+entity_only'. For each stay and pattern, the number of matching
certificates is divided by the number expected by chance, which is lower for a rare age or a small
municipality. The share of stays that each pattern explains is then fitted by expectation
maximization. This is the hit-miss form (Copas and Hilton, 1990) of the Fellegi-Sunter model.

Lookups return counts rather than lists, so all certificates are considered without generating
record pairs.
"""

from collections import ChainMap
from collections.abc import Iterator, Mapping
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import first_matching_condition
from vitalake.functions.sqltext import to_sql_literals
from vitalake.models.linkage import (
    LINKAGE_KEYS,
    read_dated_certificates,
    read_fatal_stays,
    with_same_category,
)
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import latest_per_key, aggregate_by
from vitalake.storage.workspace import checkpointed, stored_meanwhile

MAX_DISCREPANCIES = 2
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


class Discrepancy(NamedTuple):
    """An allowed mismatch between a stay and a certificate in one field.

    The certificate's value must equal the stay's after applying one of the `changes`. If there are
    no changes, the field is ignored and any value matches.
    """

    name: str
    field: str
    changes: tuple[Mapping[str, int], ...] = ()


class Probe(NamedTuple):
    """A lookup run for every stay. `variants` is the number of probes for the same pattern."""

    pattern: int
    variants: int
    given_up: str
    days: int = 0
    years: int = 0
    swapped: bool = False


DISCREPANCIES = (
    Discrepancy("date_adjacent", "egreso", ({"days": -1}, {"days": 1})),
    Discrepancy("day_month_swapped", "egreso", ({"swapped": True},)),
    Discrepancy("age_adjacent", "edad", ({"years": -1}, {"years": 1})),
    Discrepancy("any_age", "edad"),
    Discrepancy("any_sex", "sexo"),
    Discrepancy("entity_only", "munic"),
)

# Up to two discrepancies in different fields, with at most one field ignored.
PATTERNS = tuple(
    discrepancies
    for count in range(MAX_DISCREPANCIES + 1)
    for discrepancies in combinations(DISCREPANCIES, count)
    if len({d.field for d in discrepancies}) == count
    and sum(not d.changes for d in discrepancies) <= 1
)
PATTERN_NAMES = tuple(
    "+".join(d.name for d in discrepancies) or "exact" for discrepancies in PATTERNS
)

_JOIN_KEYS = ["egreso", "munic", "edad", "sexo", "given_up"]

# SQL expressions that replace an ignored field in the join key.
_WILDCARD_PLACEHOLDERS = {"munic": "string(entidad)", "edad": "0L", "sexo": "''"}

# Chance agreement on a date is estimated from monthly counts, as daily counts are too sparse.
_DAYS_PER_MONTH = 365.25 / 12
_FREQUENCY_KEY_EXPRS = {field: f"string({field})" for field in LINKAGE_KEYS} | {
    "egreso": "string(year(egreso) * 100 + month(egreso))"
}

_STATUS_RULES = {
    "linked": "causa_def IS NOT NULL",
    "ambiguous": "any_probability > 0.5",
}


def fuzzy_link_stays(
    stays: DataFrame, certificates: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Return one row per stay with its `status` and its best match's `probability` and `pattern`.

    A stay is 'linked', and includes the certificate's columns, if the match reaches
    `min_probability` and no other stay's best match is that certificate with equal or higher
    probability. It is 'ambiguous' if it probably has a certificate but isn't linked.
    """
    # Materialize the generated ids so that they stay stable under recomputation.
    certificates_with_id = certificates.withColumn(
        "certificate", F.monotonically_increasing_id()
    )
    with stored_meanwhile(stays) as stored_stays, stored_meanwhile(
        certificates_with_id
    ) as stored_certificates:
        return checkpointed(
            _link_records(stored_stays, stored_certificates, min_probability)
        )


def _link_records(
    stays: DataFrame, certificates: DataFrame, min_probability: float
) -> DataFrame:
    stays = stays.withColumn("person", F.struct(*LINKAGE_KEYS))
    persons = checkpointed(aggregate_by(stays, ["person"], copies="count(*)"))

    matches = checkpointed(_find_candidate_matches(persons, certificates))
    best_matches = checkpointed(
        _select_best_matches(matches, fit_pattern_shares(matches, persons.count()))
    )
    candidate_links = aggregate_by(
        best_matches.filter(f"probability >= {min_probability}"),
        ["certificate", "probability"],
        rivals="sum(copies)",
        person="min(person)",
    )
    links = latest_per_key(candidate_links, ["certificate"], ["probability"]).filter(
        "rivals = 1"
    )
    linked_certificates = links.join(certificates, "certificate").selectExpr(
        "person",
        "egreso AS fecha_ocurr",
        "fecha_nacim",
        "munic AS mun_resid",
        "causa_def",
    )
    person_results = checkpointed(
        best_matches.join(linked_certificates, "person", "left")
    )
    stay_results = lookup_join(stays, person_results, ["person"], "left")
    return with_same_category(
        stay_results.withColumn(
            "status", first_matching_condition(_STATUS_RULES, "unlinked")
        ).selectExpr(
            "source_name",
            "line_no",
            "afecprin",
            "status",
            "coalesce(probability, 0) AS probability",
            "pattern",
            *linked_certificates.columns[1:],
        )
    )


def fit_pattern_shares(matches: DataFrame, person_count: int) -> np.ndarray:
    """Estimate each pattern's share of persons by EM; the remainder have no matching certificate."""
    columns = {
        f"e{n}": f"sum(if(pattern = {n}, evidence, 0))" for n in range(len(PATTERNS))
    }
    evidence = checkpointed(aggregate_by(matches, ["person"], **columns).drop("person"))

    # A pseudocount of 1, distributed over all outcomes, keeps every share above 0.
    prior = np.array([0.1 ** len(discrepancies) for discrepancies in PATTERNS])
    shares = prior = prior / (prior.sum() + 1)
    for _ in range(MAX_ITERATIONS):
        terms = " + ".join(
            f"{share}D * {column}" for share, column in zip(shares, columns)
        )
        likelihoods = evidence.withColumn(
            "likelihood", F.expr(f"{1 - shares.sum()}D + {terms}")
        )
        sums = likelihoods.selectExpr(
            *(f"coalesce(sum({e} / likelihood), 0)" for e in columns)
        ).first()
        previous, shares = shares, (shares * np.array(sums) + prior) / (
            person_count + 1
        )
        if np.abs(shares - previous).max() < TOLERANCE:
            break
    return shares


def probabilistic_death_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link fatal stays to certificates, tolerating discrepancies in date, age, sex or residence."""
    return fuzzy_link_stays(
        read_fatal_stays(spark, tables_dir), read_dated_certificates(spark, tables_dir)
    )


def _generate_probes() -> Iterator[Probe]:
    for pattern, discrepancies in enumerate(PATTERNS):
        ignored_field = next((d.field for d in discrepancies if not d.changes), "")
        variants = list(product(*(d.changes for d in discrepancies if d.changes)))
        for changes in variants:
            yield Probe(pattern, len(variants), ignored_field, **ChainMap(*changes))


def _mask_ignored_field(df: DataFrame) -> DataFrame:
    """Replace the field named in `given_up` with a placeholder, so that any value matches."""
    return df.withColumns(
        {
            field: F.expr(f"if(given_up = '{field}', {placeholder}, {field})")
            for field, placeholder in _WILDCARD_PLACEHOLDERS.items()
        }
    )


def _with_value_frequencies(
    persons: DataFrame, certificates: DataFrame, certificate_count: int
) -> DataFrame:
    """Add a `<field>_share` column per field: the share of certificates with the person's value."""
    stack_args = ", ".join(
        f"'{field}', {value}" for field, value in _FREQUENCY_KEY_EXPRS.items()
    )
    values = certificates.selectExpr(
        f"stack({len(_FREQUENCY_KEY_EXPRS)}, {stack_args}) AS (field, value)"
    )
    frequencies = checkpointed(aggregate_by(values, values.columns, seen="count(*)"))
    for field, value in _FREQUENCY_KEY_EXPRS.items():
        counts = frequencies.filter(f"field = '{field}'").drop("field")
        persons = lookup_join(
            persons.withColumn("value", F.expr(value)), counts, ["value"], "left"
        )
        share = f"(coalesce(seen, 0) + 1) / {certificate_count + 1} AS {field}_share"
        persons = persons.selectExpr("* EXCEPT (value, seen)", share)
    return persons


def _find_candidate_matches(persons: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return a row per person and matching probe. `certificate` is null unless the match is unique."""
    ignored_field = F.expr(
        f"explode(array('', {to_sql_literals(_WILDCARD_PLACEHOLDERS)}))"
    )
    certificate_index = aggregate_by(
        _mask_ignored_field(certificates.withColumn("given_up", ignored_field)),
        _JOIN_KEYS,
        fits="count(*)",
        certificate="if(count(*) = 1, min(certificate), NULL)",
    )

    certificate_count = certificates.count()
    probes = ", ".join(
        f"struct({to_sql_literals(probe)})" for probe in _generate_probes()
    )
    swapped_date = "make_date(year(egreso), if(day(egreso) <= 12, day(egreso), NULL), month(egreso))"
    lookups = (
        _with_value_frequencies(
            persons.select("*", "person.*"), certificates, certificate_count
        )
        .selectExpr("*", f"inline(array({probes})) AS ({', '.join(Probe._fields)})")
        .withColumn(
            "egreso",
            F.expr(f"if(swapped, nullif({swapped_date}, egreso), egreso + days)"),
        )
        .withColumn("edad", F.expr("bigint(edad) + years"))
    )
    expected_matches = f"""variants * {certificate_count / _DAYS_PER_MONTH}D * egreso_share
        * if(given_up = 'munic', entidad_share, munic_share)
        * if(given_up = 'edad', 1, edad_share)
        * if(given_up = 'sexo', 1, sexo_share)"""
    masked_lookups = _mask_ignored_field(lookups).withColumn(
        "expected", F.expr(expected_matches)
    )
    return masked_lookups.join(certificate_index, _JOIN_KEYS).selectExpr(
        "person", "copies", "pattern", "certificate", "fits / expected AS evidence"
    )


def _select_best_matches(matches: DataFrame, shares: np.ndarray) -> DataFrame:
    """Return each person's most probable unique match and the probability of having any match."""
    support = f"array({', '.join(f'{share}D' for share in shares)})[pattern] * evidence"
    candidates = aggregate_by(
        matches,
        ["person", "copies", "certificate"],
        support=f"sum({support})",
        pattern="min(pattern)",
    )
    persons = aggregate_by(
        candidates,
        ["person", "copies"],
        support="sum(support)",
        top="max(struct(support, pattern, certificate)) FILTER (WHERE certificate IS NOT NULL)",
    )
    likelihood = f"({1 - shares.sum()}D + support)"
    return persons.selectExpr(
        "person",
        "copies",
        "top.certificate",
        f"get(array({to_sql_literals(PATTERN_NAMES)}), top.pattern) AS pattern",
        f"round(top.support / {likelihood}, 9) AS probability",
        f"support / {likelihood} AS any_probability",
    )
