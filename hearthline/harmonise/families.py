"""Identify families within households as connected components of father, mother and partner links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from hearthline.codebook import HOUSEHOLD_KEY, MAX_MEMBERS, PERSON_REGISTER
from hearthline.functions.recodes import household_of, member_number
from hearthline.sources.tables import RecordTables

_RELATIONSHIP_COLUMNS = ("rb220", "rb230", "rb240")
_SCHEMA = "survey_year int, indiv_id bigint, hh_id bigint, family_id bigint, family_size bigint, n_families bigint"


def assign_families(records: RecordTables) -> DataFrame:
    """Return each registered person with their ``family_id``, family size and household's family count.

    ``family_id`` is the lowest person id in the family. Links to other households are ignored and a
    household has at most 100 members, so a single shuffle by household replaces the iterative joins
    of a general connected-components algorithm.
    """
    household_id = household_of("rb030")
    relative_ids = [
        f"IF({household_of(column)} = {household_id}, {column}, rb030)"
        for column in _RELATIONSHIP_COLUMNS
    ]
    # Pack each member into one integer for the shuffle: two digits for their member number and two per relative.
    member_numbers = map(member_number, ["rb030", *relative_ids])
    packed_member = " + ".join(
        f"{number} * {MAX_MEMBERS**index}"
        for index, number in enumerate(member_numbers)
    )
    members_df = records[PERSON_REGISTER].selectExpr(
        "rb010 AS survey_year", f"{household_id} AS hh_id", f"{packed_member} AS member"
    )
    return (
        members_df.groupBy(*HOUSEHOLD_KEY)
        .agg(collect_set("member").alias("members"))
        .mapInArrow(_label_families, _SCHEMA)
    )


def _label_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hh_indices = batch["members"].value_parent_indices().to_numpy()
        packed_members = batch["members"].flatten().to_numpy()
        packed_members = packed_members[
            np.lexsort((packed_members % MAX_MEMBERS, hh_indices))
        ]
        node_ids, *neighbour_ids = (
            hh_indices * MAX_MEMBERS
            + packed_members // MAX_MEMBERS**index % MAX_MEMBERS
            for index in range(4)
        )
        roots = _find_component_roots(node_ids, neighbour_ids)
        hh_id = batch["hh_id"].to_numpy()[hh_indices]
        indiv_id = hh_id * MAX_MEMBERS + packed_members % MAX_MEMBERS
        yield pa.record_batch(
            {
                "survey_year": batch["survey_year"].take(hh_indices),
                "indiv_id": indiv_id,
                "hh_id": hh_id,
                "family_id": indiv_id[roots],
                "family_size": np.bincount(roots)[roots],
                "n_families": np.bincount(hh_indices[np.unique(roots)])[hh_indices],
            }
        )


def _find_component_roots(
    node_ids: np.ndarray, neighbour_ids: list[np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each node's connected component. Edges are undirected; ``node_ids`` must be sorted."""
    sources = np.tile(np.arange(len(node_ids)), len(neighbour_ids))
    target_ids = np.concatenate(neighbour_ids)
    targets = np.searchsorted(node_ids, target_ids).clip(max=len(node_ids) - 1)
    is_valid_edge = (node_ids[targets] == target_ids) & (targets != sources)
    sources = sources[is_valid_edge]
    targets = targets[is_valid_edge]
    roots = np.arange(len(node_ids))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        np.minimum.at(roots, targets, roots[sources])
        roots = roots[roots]
    return roots
