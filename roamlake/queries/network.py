"""Social graph queries over direct messages and reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.plans import contacts as relations
from roamlake.plans import messaging, network
from roamlake.plans.contacts import get_friendships, get_subscribers
from roamlake.plans.positions import get_last_positions
from roamlake.queries.snapshot import Snapshot
from roamlake.scratch import materialize


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs linked by direct messages, with message counts in each direction."""
    return relations.build_contacts(Snapshot(spark, data_dir).rows)


def message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city-to-city message flows from the sender's and recipient's locations at send time."""
    return messaging.message_flows(Snapshot(spark, data_dir).zoned)


def reaction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and cities each message reached, based on its reactions."""
    data = Snapshot(spark, data_dir)
    return messaging.compute_reaction_reach(data.rows, data.zones)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per user to measure local clustering in the mutual-contact graph."""
    return network.count_triangles(
        materialize(get_friendships(Snapshot(spark, data_dir).rows))
    )


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-contact graph."""
    data = Snapshot(spark, data_dir)
    return network.find_components(data.users, get_friendships(data.rows))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city and PageRank in the direct-message graph."""
    data = Snapshot(spark, data_dir)
    return network.compute_influence(
        relations.build_contacts(data.rows), data.locations
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mutual-contact graph and find each one's main city."""
    data = Snapshot(spark, data_dir)
    return network.detect_communities(
        materialize(get_friendships(data.rows)), data.locations
    )


def channel_word_of_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance to the largest channel's subscribers in the mutual-contact graph."""
    data = Snapshot(spark, data_dir)
    return network.compute_hops_to_top_channel(
        data.users, get_friendships(data.rows), materialize(get_subscribers(data.rows))
    )


def zone_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city from mutual contacts for each user with no known location."""
    data = Snapshot(spark, data_dir)
    return network.infer_zones(data.users, get_friendships(data.rows), data.locations)


def zone_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply rates and reply times for direct messages by sender city."""
    data = Snapshot(spark, data_dir)
    return messaging.compute_reply_times(data.rows, data.zones)


def contact_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances between contacts to assess the coverage of a friend suggestion radius."""
    data = Snapshot(spark, data_dir)
    return messaging.compute_contact_distances(
        relations.build_contacts(data.rows), materialize(get_last_positions(data.rows))
    )
