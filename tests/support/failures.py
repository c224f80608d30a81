"""Fault injection helpers that fail a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from labscreen.sources.versions import VersionStore

INJECTED_FAILURE_MESSAGE = "made-up power cut"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Repartition into two partitions and make the second partition's task fail."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() == 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


@contextmanager
def stopped_at(path: str, published: bool) -> Iterator[None]:
    """Inject and expect a failure just before publishing ``path`` (just after if ``published``)."""
    original_publish = VersionStore.publish

    def publish_with_failure(store: VersionStore, metadata: dict, after: dict) -> None:
        is_target = store.root.endswith(path)
        if published or not is_target:
            original_publish(store, metadata, after)
        if is_target:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(VersionStore, "publish", publish_with_failure):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield
