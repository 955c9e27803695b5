"""Find orphaned data folders in a namespace."""

from collections.abc import Iterator

from openslip.sinks.namespace import VERSION, Namespace
from openslip.sinks.partitioned import partition_clause, parse_partition_path
from openslip.workspace import list_subfolders


def find_unused_folders(namespace: Namespace) -> list[str]:
    """List folders left by superseded versions and failed writes. Call only while no job is writing to the namespace.

    The folders are safe to delete once all queries that started before they were superseded have finished.
    """
    referenced_segments = {
        segment
        for location in _iter_referenced_locations(namespace)
        for segment in location.split("/")
    }
    return [
        f"{namespace.location}/{table}/{version}"
        for table in list_subfolders(namespace.spark, namespace.location)
        for version in list_subfolders(namespace.spark, f"{namespace.location}/{table}")
        if VERSION.fullmatch(version) and version not in referenced_segments
    ]


def _iter_referenced_locations(namespace: Namespace) -> Iterator[str]:
    """Yield every table and partition location, skipping versions that no active view references."""
    metadata_by_table = {name: namespace.details(name) for name in namespace.names()}
    view_queries = (
        metadata.get("View Text", "")
        for name, metadata in metadata_by_table.items()
        if not VERSION.search(name)
    )
    active_versions = set(VERSION.findall(" ".join(view_queries)))
    for name, metadata in metadata_by_table.items():
        if "Location" in metadata and active_versions.issuperset(VERSION.findall(name)):
            yield metadata["Location"]
            if "# Partition Information" in metadata:
                for row in namespace.spark.sql(
                    f"SHOW PARTITIONS {namespace.identifier(name)}"
                ).collect():
                    yield namespace.details(
                        name, partition_clause(parse_partition_path(row.partition))
                    )["Location"]
