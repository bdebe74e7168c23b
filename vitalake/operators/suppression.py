"""Cell suppression for counts by area and two nested dimensions, including all subtotals.

Primary suppression hides counts below the threshold, including zeros, so that suppression itself
doesn't disclose a case. These counts could still be recovered by differencing along either
hierarchy, so complementary suppression is applied as in the hypercube method. Each small count is
assigned a perturbation: a change to the leaf cells that alters it and leaves no count negative. One
of its cases swaps places with a partner case, moves to just the partner's place or cell, or is
removed. Every count affected by a perturbation is also suppressed.

The perturbed table is consistent with every published figure, so no suppressed nonzero count can be
derived from the totals. The candidate perturbation that suppresses the fewest large counts is
chosen. An area's cells and subtotals are encoded as a bitmask, so the cost reduces to counting
bits. Most small counts have the same selection inputs as many others in their region, so each
distinct scenario is evaluated only once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.sqltext import literal, to_sql_literals
from vitalake.operators.lookup import lookup_join
from vitalake.operators.reshape import aggregate_by
from vitalake.storage.workspace import checkpointed

# Number of candidate swap partners per cell, both within each region and nationally. Candidates
# are the smallest places with a case in that cell.
_PARTNERS_PER_CELL = 2

# Cost of suppressing a large regional or national count, relative to a place-level count.
_REGION_COST, _COUNTRY_COST = 4, 16

# Penalty for perturbations without a second cell: they alter area totals, which users need most.
_TOTAL_COST = 3

# Exceeds a region's partner count in any layout, so cost and index can be packed into one integer.
_MAX_PARTNER_SLOTS = 1024

_LOCATION_KEYS = ("edition", "region", "place")
_LARGE_MASK_COLUMNS = "place_large, region_large, country_large"
_PLACE_COLUMNS = f"region, place, {_LARGE_MASK_COLUMNS}"


class TableLayout(NamedTuple):
    """The `group` and `item` values, with one bit per leaf cell, group subtotal and grand total."""

    groups: Sequence
    items: Sequence

    @property
    def cells(self) -> int:
        """The number of leaf cells in an area."""
        return len(self.groups) * len(self.items)

    @property
    def total_bit(self) -> int:
        """The position of the grand total, which is the highest bit."""
        return self.cells + len(self.groups)

    def bits(self, cell: str) -> list[str]:
        """Return SQL for the bit positions of a cell, its group subtotal and the grand total."""
        return [
            cell,
            f"{self.cells} + int({cell} DIV {len(self.items)})",
            str(self.total_bit),
        ]

    def mask(self, cell: str) -> str:
        """Return SQL for a bitmask with only the positions in `bits(cell)` set."""
        return (
            "(" + " | ".join(f"shiftleft(1L, {bit})" for bit in self.bits(cell)) + ")"
        )


def suppress_small_cells(
    cells: DataFrame, layout: TableLayout, threshold: int
) -> DataFrame:
    """Return all cells and subtotals per `edition`, with the count `n` null where `suppressed`.

    `cells` must have `edition`, `region`, `place`, `group`, `item` and `n` columns. Represent a
    place with no cases by one zero-count cell. `area_depth` and `cell_depth` (0 to 2) give each
    output row's level in the region/place and group/item hierarchies.
    """
    if layout.total_bit > 62:
        raise ValueError("An area can have at most 63 cells and subtotals")
    place_summary = _summarize_areas(
        _count_by_place(cells, layout), _LOCATION_KEYS, threshold
    )
    place_summary = checkpointed(
        place_summary.withColumn("area", F.expr(_area_key_sql(2))).drop(*_LOCATION_KEYS)
    )
    rollup_counts = checkpointed(_roll_up_counts(place_summary, layout))
    rollup_summary = checkpointed(_summarize_areas(rollup_counts, ["area"], threshold))
    places = _build_place_masks(place_summary, rollup_summary)
    partners = checkpointed(_find_swap_partners(places, layout))
    swap_masks = _compute_swap_masks(
        _get_sensitive_cases(places, rollup_counts, partners, threshold),
        partners,
        layout,
    )
    areas = place_summary.unionByName(rollup_summary).selectExpr(
        "area", "large", "map_from_arrays(held.bit, held.n) AS counts"
    )
    return _build_output_cells(
        areas.join(swap_masks, "area", "left").fillna(0, ["altered"]), layout
    )


def _value_index_sql(column: str, values: Sequence) -> str:
    when_clauses = (
        f"WHEN {column} <=> {literal(value)} THEN {i}" for i, value in enumerate(values)
    )
    return f"CASE {' '.join(when_clauses)} END"


def _area_key_sql(depth: int | str, prefix: str = "") -> str:
    """Return SQL for a country, region or place key. `prefix` qualifies `region` and `place`."""
    return f"""named_struct('edition', edition, 'region', if({depth} > 0, {prefix}region, NULL),
        'place', if({depth} > 1, {prefix}place, NULL), 'area_depth', {depth})"""


def _explode_cell_bits(cells: DataFrame, layout: TableLayout) -> DataFrame:
    """Explode each row into one row per `bit` that its `cell` contributes to."""
    return cells.withColumn(
        "bit", F.expr(f"explode(array({', '.join(layout.bits('cell'))}))")
    )


def _count_by_place(cells: DataFrame, layout: TableLayout) -> DataFrame:
    """Sum counts by place and `bit`, keeping the `cell` of one representative case."""
    group_index = _value_index_sql("group", layout.groups)
    item_index = _value_index_sql("item", layout.items)
    indexed = cells.selectExpr(
        *_LOCATION_KEYS,
        "n",
        f"{group_index} * {len(layout.items)} + {item_index} AS cell",
    )
    exploded = _explode_cell_bits(indexed.repartition(*_LOCATION_KEYS), layout)
    return aggregate_by(
        exploded,
        [*_LOCATION_KEYS, "bit"],
        cell="min(cell) FILTER (WHERE n > 0)",
        n="sum(n)",
    )


def _roll_up_counts(place_summary: DataFrame, layout: TableLayout) -> DataFrame:
    """Roll up the count of each `bit` to region and country level.

    Each count keeps the `cell` and place key (`home`) of one representative case.
    """
    leaf_cells = place_summary.selectExpr("area.*", "inline_outer(held)").filter(
        "bit <=> cell"
    )
    region_counts = aggregate_by(
        leaf_cells.fillna(0, ["cell", "n"]),
        ["edition", "region", "cell"],
        least="min(struct(place)) FILTER (WHERE n > 0)",
        n="sum(n)",
    )
    area_cells = region_counts.select("*", "least.place").selectExpr(
        "cell",
        "n",
        f"{_area_key_sql(2)} AS home",
        f"explode(array({_area_key_sql(0)}, {_area_key_sql(1)})) AS area",
    )
    representative_sql = "min(struct(cell, home)) FILTER (WHERE n > 0)"
    counts = aggregate_by(
        _explode_cell_bits(area_cells, layout),
        ["area", "bit"],
        witness=representative_sql,
        n="sum(n)",
    )
    return counts.select("area", "bit", "n", "witness.*")


def _summarize_areas(
    counts: DataFrame, key: Sequence[str], threshold: int
) -> DataFrame:
    """Aggregate counts to one row per area.

    `large` is a bitmask of the counts at or above `threshold`, and `held` lists all nonzero counts.
    """
    return aggregate_by(
        counts,
        key,
        large=f"bit_or(if(n >= {threshold}, shiftleft(1L, bit), 0))",
        total="max(n)",
        held="collect_list(struct(bit, n, cell)) FILTER (WHERE n > 0)",
    )


def _build_place_masks(
    place_summary: DataFrame, rollup_summary: DataFrame
) -> DataFrame:
    """Return each place with its large-count bitmasks at place, region and country level."""
    places = place_summary.selectExpr(
        "area AS home", "area.*", "total", "held", "large AS place_large"
    )
    for depth, level in enumerate(["country", "region"]):
        parents = rollup_summary.filter(f"area.area_depth = {depth}")
        parents = parents.selectExpr(
            "area", f"large AS {level}_large", f"total AS {level}_total"
        )
        places = lookup_join(
            places.withColumn("area", F.expr(_area_key_sql(depth))), parents, ["area"]
        )
    return places.withColumnRenamed("area", "home_region")


def _find_swap_partners(places: DataFrame, layout: TableLayout) -> DataFrame:
    """List the candidate swap partners for each region. The layout bounds the list's length.

    A partner with `mask` 0 provides only a place, and one with `placed` false provides only a cell.
    `offering` lists the candidate places that belong to the region itself.
    """
    nonzero_cells_sql = f"filter(held.bit, bit -> bit < {layout.cells})"
    masks_template = f"array_append(transform({{}}, cell -> {layout.mask('cell')}), 0L)"
    candidates = places.selectExpr(
        "*",
        "true AS placed",
        f"explode({masks_template.format(nonzero_cells_sql)}) AS mask",
    )

    def select_smallest(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
        rank_sql = (
            f"row_number() OVER (PARTITION BY {partition_by}, mask ORDER BY {order_by})"
        )
        return df.withColumn("rank", F.expr(rank_sql)).filter(
            f"rank <= {_PARTNERS_PER_CELL}"
        )

    regional = select_smallest(candidates.drop("held"), "home_region", "total, place")
    national = select_smallest(
        regional.filter("rank = 1"), "edition", "region_total, region"
    )
    partner_list_sql = (
        f"sort_array(collect_list(struct(mask, placed, {_PLACE_COLUMNS})))"
    )
    null_place_sql = ", ".join(
        f"NULL AS {field}" for field in _PLACE_COLUMNS.split(", ")
    )
    all_masks_sql = masks_template.format(f"sequence(0, {layout.cells - 1})")
    cell_only_sql = f"transform({all_masks_sql}, mask -> struct(mask, false AS placed, {null_place_sql}))"
    partner_places_sql = "collect_set(struct(place))"
    return (
        aggregate_by(
            regional,
            ["edition", "home_region"],
            near=partner_list_sql,
            offering=partner_places_sql,
        )
        .join(aggregate_by(national, ["edition"], far=partner_list_sql), "edition")
        .selectExpr(
            "home_region", "offering", f"concat(near, far, {cell_only_sql}) AS partners"
        )
    )


def _get_sensitive_cases(
    places: DataFrame, rollup_counts: DataFrame, partners: DataFrame, threshold: int
) -> DataFrame:
    """Return the `place` and `situation` of one representative case per small count.

    `situation` holds all inputs to partner selection. It includes the place only if that place is
    itself a candidate partner, because a place can't swap with itself.
    """
    is_small = f"n > 0 AND n < {threshold}"
    places = lookup_join(
        places.filter("total > 0"), partners.drop("partners"), ["home_region"]
    )
    places = places.withColumn(
        "is_partner", F.expr("array_contains(offering, struct(place))")
    )
    small_counts = rollup_counts.filter(is_small)
    representatives = small_counts.selectExpr(
        "home", "area.area_depth AS depth", "bit", "n", "cell"
    )
    return (
        places.selectExpr("*", "2 AS depth", "inline(held)")
        .filter(is_small)
        .unionByName(lookup_join(places, representatives, ["home"]))
        .selectExpr(
            "place",
            f"""struct(edition, region, depth, bit, cell, {_LARGE_MASK_COLUMNS}, is_partner,
                if(is_partner, place, NULL) AS place) AS situation""",
        )
    )


def _select_cheapest_partners(
    cases: DataFrame, partners: DataFrame, layout: TableLayout
) -> DataFrame:
    """Select the lowest-cost partner for each `situation`.

    `seat` is the partner's index in the region's list. Ties go to the lowest index.
    """

    def build_cost_sql(*masks: str) -> str:
        bit_counts = " + ".join(
            f"bit_count((own ^ other.mask) & {mask})" for mask in masks
        )
        return f"({bit_counts}) * if(other.mask = 0, {_TOTAL_COST}, 1)"

    place_cost_sql = build_cost_sql("place_large", "other.place_large")
    cost_sql = f"""CASE
        WHEN getbit(own ^ other.mask, bit) = 0 THEN NULL
        WHEN NOT other.placed THEN {build_cost_sql("place_large")}
            + {_REGION_COST} * {build_cost_sql("region_large")} + {_COUNTRY_COST} * {build_cost_sql("country_large")}
        WHEN depth > 0 AND NOT other.region <=> region
            THEN {place_cost_sql} + {_REGION_COST} * {build_cost_sql("region_large", "other.region_large")}
        WHEN depth > 1 AND NOT (is_partner AND other.place <=> place) THEN {place_cost_sql}
    END"""
    scenarios = cases.select("situation").distinct()
    scenarios = checkpointed(
        scenarios.withColumn("number", F.monotonically_increasing_id())
    )
    flattened = scenarios.select("number", "situation.*").selectExpr(
        "*", f"{_area_key_sql(1)} AS home_region", f"{layout.mask('cell')} AS own"
    )
    candidates = lookup_join(
        flattened, partners.drop("offering"), ["home_region"]
    ).selectExpr("*", "posexplode(partners) AS (seat, other)")
    cheapest = aggregate_by(
        candidates,
        ["number"],
        seat=f"min({cost_sql} * {_MAX_PARTNER_SLOTS} + seat) % {_MAX_PARTNER_SLOTS}",
    )
    return scenarios.join(cheapest, "number").drop("number")


def _compute_swap_masks(
    cases: DataFrame, partners: DataFrame, layout: TableLayout
) -> DataFrame:
    """Compute, per `area`, the bitmask of counts `altered` by the cases' lowest-cost perturbations.

    A perturbation affects the areas that contain exactly one of its two places.
    """
    assignments = lookup_join(
        cases,
        checkpointed(_select_cheapest_partners(cases, partners, layout)),
        ["situation"],
    )
    assignments = assignments.select(
        "situation.edition", "situation.region", "place", "situation.cell", "seat"
    )
    assignments = assignments.withColumn("home_region", F.expr(_area_key_sql(1)))
    min_depth_sql = "CASE WHEN NOT chosen.placed THEN 0 WHEN chosen.region <=> region THEN 2 ELSE 1 END"
    case_area = _area_key_sql("depth")
    partner_area = _area_key_sql("depth", "chosen.")
    changes = (
        lookup_join(assignments, partners.drop("offering"), ["home_region"])
        .selectExpr(*_LOCATION_KEYS, "cell", "partners[seat] AS chosen")
        .selectExpr("*", f"explode(sequence({min_depth_sql}, 2)) AS depth")
        .selectExpr(
            f"explode(if(chosen.placed, array({case_area}, {partner_area}), array({case_area}))) AS area",
            f"{layout.mask('cell')} ^ chosen.mask AS altered",
        )
    )
    return aggregate_by(changes, ["area"], altered="bit_or(altered)")


def _build_output_cells(areas: DataFrame, layout: TableLayout) -> DataFrame:
    """Build one output row per area and bit.

    Zeros are published when their parent total and all other counts under it are published.
    """
    num_items = len(layout.items)
    num_cells = layout.cells
    total_bit = layout.total_bit
    return (
        areas.selectExpr("*", f"explode(sequence(0, {total_bit})) AS bit")
        .selectExpr(
            "*",
            f"if(bit < {num_cells}, int(bit DIV {num_items}), bit - {num_cells}) AS group_no",
        )
        .selectExpr(
            "*",
            f"getbit(large, {num_cells} + group_no) = 1 OR altered >> {num_cells} = 0 AND getbit(large, "
            f"{total_bit}) = 1 AS sum_known",
            f"altered & shiftleft({(1 << num_items) - 1}L, {num_items} * group_no) = 0 AS items_intact",
        )
        .selectExpr(
            "*",
            f"""getbit(altered, bit) = 0 AND (getbit(large, bit) = 1 OR sum_known AND items_intact
                AND getbit(altered, {num_cells} + group_no) = 0) AS shown""",
        )
        .selectExpr(
            "area.*",
            f"get(array({to_sql_literals(layout.groups)}), group_no) AS group",
            f"if(bit < {num_cells}, array({to_sql_literals(layout.items)})[bit % {num_items}], NULL) AS item",
            f"int(bit < {num_cells}) + int(bit < {total_bit}) AS cell_depth",
            "if(shown, coalesce(counts[bit], 0), NULL) AS n",
            "NOT shown AS suppressed",
        )
    )
