"""Top-k friend suggestions per user, computed without enumerating every pair in dense areas.

Each of a user's top suggestions is also among the nearest non-contacts who follow all the channels that the two share,
since any nearer one ranks higher. The search therefore runs within groups of users who follow a given set of channels.
Where a group is sparse, its pairs are enumerated. Where it is dense, only the nearest neighbours are taken, and the
group is split by one more channel to find users who may be farther away but share more channels.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km
from roamlake.operators.grid import Grid
from roamlake.operators.neighbours import find_nearest_in_groups
from roamlake.operators.pairs import (
    PAIR_KEYS,
    to_bidirectional_edges,
    user_pair,
    join_both_users,
)
from roamlake.operators.proximity import distance_join
from roamlake.operators.ranking import top_per_group
from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import get_contact_pairs, get_subscribers
from roamlake.plans.friends import (
    NEARBY_KM,
    find_nearby_co_subscribers,
    join_subscriber_locations,
)
from roamlake.plans.positions import get_last_locations
from roamlake.scratch import materialize, materialize_all

# A group is dense in a grid cell if more than this many of its members are within range of the cell.
CROWD = 200
# Channel sets multiply with every split, so groups still dense after this many splits have their pairs enumerated.
MOST_SPLITS = 4
CANDIDATE_COLUMNS = ["user_id", "other_user_id", "distance_km"]


def get_top_suggestions(
    events: DataFrame, zones: Zones, size: int = 10, km: float = NEARBY_KM
) -> DataFrame:
    """Return each user's top suggestions, ranked by most shared channels, then distance. Ignores duplicate events."""
    subscriber_locations, contacts = materialize_all(
        join_subscriber_locations(
            get_subscribers(events), get_last_locations(events, zones)
        ),
        get_contact_pairs(events),
    )
    pairs = _find_suggestion_candidates(subscriber_locations, contacts, size, km).join(
        contacts, PAIR_KEYS, "left_anti"
    )
    suggestions = to_bidirectional_edges(
        pairs.select(*PAIR_KEYS, "shared_channels", "distance_km"),
        "user_id",
        "suggested_id",
    )
    order = [F.col("shared_channels").desc(), "distance_km", "suggested_id"]
    top_suggestions = top_per_group(
        suggestions, ["user_id"], order, size, "suggestion_rank"
    )
    return top_suggestions.select(
        "user_id", "suggestion_rank", "suggested_id", "shared_channels", "distance_km"
    )


def _find_suggestion_candidates(
    subscriber_locations: DataFrame, contacts: DataFrame, size: int, km: float
) -> DataFrame:
    """Return a subset of the ``find_nearby_co_subscribers`` pairs that includes every user's top non-contacts."""
    members = subscriber_locations.select(
        F.array("channel_id").alias("group"), "user_id", "lat", "lon"
    )
    dense_cells = _find_dense_groups(members, km)
    if dense_cells.isEmpty():
        return find_nearby_co_subscribers(subscriber_locations, km)
    members = materialize(_with_required_neighbours(members, contacts, size, km))
    candidate_dfs = []
    for _ in range(MOST_SPLITS):
        with_density = materialize(
            lookup_join(
                Grid(2 * km).place(members), dense_cells, ["group", "cell"], "left"
            )
        )
        candidate_dfs.append(
            _find_all_pairs(with_density.filter("count IS NULL"), members, km)
        )
        dense_group_members = lookup_join(
            with_density, dense_cells.select("group").distinct(), ["group"], "left_semi"
        )
        dense_group_members = materialize(
            dense_group_members.withColumn(
                "wanted", F.when(F.col("count").isNotNull(), F.col("wanted"))
            )
        )
        candidate_dfs.append(
            find_nearest_in_groups(dense_group_members, km).select(CANDIDATE_COLUMNS)
        )
        members = materialize(
            _split_groups_by_channel(dense_group_members, subscriber_locations)
        )
        if (dense_cells := _find_dense_groups(members, km)).isEmpty():
            break
    candidates = functools.reduce(
        DataFrame.union, candidate_dfs, _find_all_pairs(members, members, km)
    )
    distinct_pairs = materialize(
        candidates.groupBy(*user_pair()).agg(F.min("distance_km").alias("distance_km"))
    )
    shared_channels = find_common_items(
        distinct_pairs,
        PAIR_KEYS,
        subscriber_locations.select("user_id", "channel_id"),
        "user_id",
    )
    return shared_channels.groupBy(*distinct_pairs.columns).agg(
        F.count("*").alias("shared_channels")
    )


def _find_dense_groups(members: DataFrame, km: float) -> DataFrame:
    cell_counts = Grid(2 * km).cover(members, km).groupBy("group", "cell").count()
    return materialize(cell_counts.filter(F.col("count") > CROWD))


def _with_required_neighbours(
    members: DataFrame, contacts: DataFrame, size: int, km: float
) -> DataFrame:
    """Add the number of neighbours each user needs to guarantee ``size`` non-contacts: one extra per nearby contact."""
    contact_locations = join_both_users(
        contacts, members.select("user_id", "lat", "lon").distinct()
    )
    nearby_contacts = contact_locations.filter(
        haversine_km("lat", "lon", "other_lat", "other_lon") <= km
    )
    contact_counts = (
        nearby_contacts.select(F.explode(F.array(*PAIR_KEYS)).alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    required_neighbours = (size + F.zeroifnull("count")).alias("wanted")
    return lookup_join(members, contact_counts, ["user_id"], "left").select(
        *members.columns, required_neighbours
    )


def _find_all_pairs(
    query_members: DataFrame, members: DataFrame, km: float
) -> DataFrame:
    columns = ["group", "user_id", "lat", "lon"]
    pairs = distance_join(
        members.select(columns),
        query_members.filter("wanted IS NOT NULL").select(columns),
        km,
        on=["group"],
    )
    distance = haversine_km("lat", "lon", "other_lat", "other_lon")
    return (
        pairs.filter("user_id != other_user_id")
        .withColumn("distance_km", distance)
        .select(CANDIDATE_COLUMNS)
    )


def _split_groups_by_channel(
    members: DataFrame, subscriber_locations: DataFrame
) -> DataFrame:
    """Return a row per member and additional channel they follow, keeping each group's channels in ascending order."""
    member_channels = pair_join(
        members, subscriber_locations.select("user_id", "channel_id"), ["user_id"]
    )
    extended_group = F.array_append("group", F.col("channel_id")).alias("group")
    return member_channels.filter("channel_id > element_at(group, -1)").select(
        extended_group, "user_id", "lat", "lon", "wanted"
    )
