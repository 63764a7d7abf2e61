"""Entity resolution for traveller names, so that spending can be aggregated per person.

Neither identifier is unique on its own: the published tax id is masked to six digits, and different
people can have the same name. Names are therefore compared within a block (the ``circle`` column):
mentions with the same masked tax id, or mentions with no tax id in the same government body.

1. Names in a block match if they differ only in case, accents, spacing or a single typo.
2. An abbreviated name, with middle names reduced to initials or omitted, is merged into the full
   name if the match is unique in the block, or at least unique in both the block and the body.
3. A name without a tax id is merged into a person in the same body if it matches the full or
   abbreviated name of exactly one.

Trips whose traveller's name is withheld are not attributed to anyone.

There are no pairwise comparisons. Each mention generates a few match keys and is linked to one
representative mention per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viatica.functions.amounts import money_sum
from viatica.functions.text import words
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.graph import connected_components
from viatica.operators.skew import salted_join
from viatica.sources.scratch import materialize

# In shorter names, a one-letter difference too often means a different person.
MIN_FUZZY_NAME_LENGTH = 8


def resolve_persons(trips: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Return each named silver trip with its resolved person and their name, trip count and total cost.

    The tax id is read from ``raw_trips`` and never exposed in the result: ``person_id`` is
    the id of the person's first trip, and ``person_name`` is the most complete common spelling.
    """
    trip_mentions = materialize(_with_mentions(trips, raw_trips))
    mentions = materialize(
        summarize(
            trip_mentions,
            ["mention", "circle", "tax_id", "body", "name", "nome_viajante"],
            trips="count(*)",
            cost="sum(valor_total)",
            first_trip=f"min({TRIP_ID})",
        )
    )
    mention_to_person = materialize(_cluster_mentions(mentions))
    persons = summarize(
        mentions.join(mention_to_person, "mention"),
        ["person"],
        person_id="min(first_trip)",
        person_name=r"max_by(nome_viajante, (regexp_count(name, r'\p{L}{2,}'), trips, length(name), nome_viajante))",
        person_trips="sum(trips)",
        person_cost=money_sum("cost", 22),
    )
    return salted_join(
        trip_mentions, mention_to_person.join(persons, "person"), ["mention"]
    ).select(
        TRIP_ID,
        "nome_viajante",
        "valor_total",
        "person_id",
        "person_name",
        "person_trips",
        "person_cost",
    )


def _with_mentions(trips: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Return named trips with their matching attributes. Trips sharing a ``mention`` always resolve to one person."""
    tax_id_expr = "try_cast(regexp_replace(cpf_viajante, '[^0-9]+', '') AS bigint)"
    tax_ids = summarize(raw_trips, [TRIP_ID], tax_id=f"max({tax_id_expr})")
    return (
        trips.filter("nome_viajante IS NOT NULL")
        .join(tax_ids, TRIP_ID)
        .selectExpr(
            TRIP_ID,
            "nome_viajante",
            "valor_total",
            "tax_id",
            "nvl(cod_orgao_superior, '') AS body",
            f"nvl(nullif(array_join({words('nome_viajante')}, ' '), ''), nome_viajante) AS name",
        )
        .selectExpr(
            "*", "nvl2(tax_id, concat('#', tax_id), concat('@', body)) AS circle"
        )
        .selectExpr("*", "concat(name, circle) AS mention")
    )


def _cluster_mentions(mentions: DataFrame) -> DataFrame:
    """Map each ``mention`` to a ``person``, identified by a representative mention."""
    components = connected_components(_fuzzy_match_edges(mentions)).toDF(
        "mention", "component"
    )
    clustered = materialize(
        mentions.join(components, "mention", "left").selectExpr(
            "*", "nvl(component, mention) AS person"
        )
    )
    joined = salted_join(
        clustered, _match_abbreviated_names(clustered), ["person"], "left"
    )
    return joined.selectExpr("mention", "nvl(fuller, person) AS person").distinct()


def _fuzzy_match_edges(mentions: DataFrame) -> DataFrame:
    """Return edges between mentions in the same block whose names share a match key.

    The keys are the name and its single-character deletions, excluding deleted initials. Names that
    differ by one insertion, deletion, substitution or adjacent transposition share at least one key.
    Without a tax id the first name must match exactly, to avoid merging Paulo with Paula.
    """
    ambiguous = summarize(
        mentions, ["circle"], several="min(xxhash64(name)) < max(xxhash64(name))"
    ).filter("several")
    start_pos = "nvl2(tax_id, 1, nvl(nullif(instr(name, ' '), 0), length(name) + 1))"
    deletion_variants = f"""if(length(name) < {MIN_FUZZY_NAME_LENGTH}, array(name),
                   transform(sequence({start_pos}, length(name) + 1), at -> overlay(name, '', at, 1)))"""
    match_keys = materialize(
        salted_join(mentions, ambiguous, ["circle"], "left_semi")
        .selectExpr("*", f"explode({deletion_variants}) AS variant")
        .filter("NOT contains(variant, '  ')")
        .selectExpr(
            "mention",
            "xxhash64(circle, variant) AS match_key",
            "xxhash64(circle) AS circle",
        )
    )
    join_keys = ["match_key", "circle"]
    # Nearly every key belongs to a single mention. Filter those out with a numeric aggregate, which avoids a sort.
    shared = summarize(
        match_keys, join_keys, several="min(xxhash64(mention)) < max(xxhash64(mention))"
    ).filter("several")
    matched = materialize(match_keys.join(materialize(shared), join_keys, "left_semi"))
    return matched.join(
        summarize(matched, join_keys, dst="min(mention)"), join_keys
    ).selectExpr("mention AS src", "dst")


def _match_abbreviated_names(clustered: DataFrame) -> DataFrame:
    """Map each ``person`` whose name abbreviates exactly one other person's to that person (``fuller``).

    Each person is indexed by their name variants and looks up their own name, with both keys qualified
    by the applicable scopes. Persons whose own name matches someone else are excluded as merge targets.
    """
    body_scope = "concat('@', body)"
    block_body_scope = "concat(circle, '@', body)"
    variants = clustered.selectExpr("*", f"explode({_name_variants('name')}) AS form")
    variant_keys = variants.selectExpr(
        "person",
        "form",
        f"""explode(CASE WHEN form <> name THEN nvl2(tax_id, array({block_body_scope}, circle, {body_scope}), array(circle))
                         WHEN tax_id IS NOT NULL THEN array({body_scope}) END) AS scope""",
    ).selectExpr("person AS fuller", "concat(form, scope) AS call")
    lookup_keys = clustered.selectExpr(
        "*",
        f"posexplode(nvl2(tax_id, array({block_body_scope}, circle), array(circle))) AS (distance, scope)",
    ).selectExpr("person", "distance", "concat(name, scope) AS call")

    matched_variants = materialize(
        variant_keys.join(lookup_keys.select("call").distinct(), "call", "left_semi")
    )
    matched_lookups = materialize(
        lookup_keys.join(
            summarize(
                matched_variants, ["call"], one="min(fuller)", other="max(fuller)"
            ),
            "call",
        )
        .filter("one <> person OR other <> person")
        .select(lookup_keys.columns)
    )
    candidates = matched_variants.join(
        matched_lookups.selectExpr("person AS fuller"), "fuller", "left_anti"
    )
    unambiguous = summarize(
        candidates, ["call"], fuller="min(fuller)", last="max(fuller)"
    ).filter("fuller = last")
    return summarize(
        matched_lookups.join(unambiguous, "call"),
        ["person"],
        fuller="min(struct(distance, fuller)).fuller",
    )


def _name_variants(name: str) -> str:
    """Build a SQL array of a normalized name and its variants, shortening or dropping particles and middle names."""
    no_particles = f"regexp_replace({name}, ' (?:d[aeo]s?|e)(?= )', '')"
    initials = [
        rf"regexp_replace({variant}, r'(?<= \p{{L}})\p{{L}}+(?= )', '')"
        for variant in (name, no_particles)
    ]
    middle_name_variants = f"""flatten(transform(
        slice(split({name}, ' '), 2, greatest(regexp_count({name}, ' ') - 1, 0)),
        word -> transform(array(' ', ' ' || left(word, 1) || ' '), short -> replace({name}, ' ' || word || ' ', short))
    ))"""
    first_and_last = f"regexp_replace({name}, ' .* ', ' ')"
    return f"array_union(array({name}, {no_particles}, {', '.join(initials)}, {first_and_last}), {middle_name_variants})"
