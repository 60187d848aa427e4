"""Session spans are passed to each user's state in a single column, without data loss."""

import re

import pytest

from reelspark.streaming import sessions
from reelspark.streaming.sources import FileSource
from reelspark.tables import RATINGS
from tests.comparing import collect_sorted_rows
from tests.datasets import write_rows


@pytest.fixture
def fold(spark, store, tmp_path):
    """Return a function that writes a new ratings file and resumes the sessionization job to process it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(*ratings):
        write_rows(
            input_dir / f"{store.last_batch(sessions.SESSIONS.name) + 1}.parquet",
            RATINGS,
            list(ratings),
        )
        query = sessions.keep_sessions(
            FileSource(str(input_dir), RATINGS).read(spark), store, interval=None
        )
        query.awaitTermination()
        return query

    return process_batch


def test_stateful_udf_receives_only_two_columns(fold, capsys):
    fold((1, 5, 4.0, 0)).explain()
    (udf_args,) = re.findall(
        r"FlatMapGroupsInPandasWithState \w+\((.*?)\)", capsys.readouterr().out
    )
    assert len(udf_args.split(",")) == 2


def test_preserves_null_duplicate_and_extreme_values(fold, store):
    big = 2**62 + 1
    fold(
        (big, big, 0.1, big),
        (None, 5, 4.0, -7),
        (1, None, None, 0),
        (2, 5, 1e308, 0),
        (2, 5, 1e308, 0),
    )
    fold(
        (big, big + 1, 0.2, big + 1_800),
        (None, 5, float("nan"), -7),
        (3, 5, 2.0, 9),
        (3, 6, 1.0, None),
    )
    assert collect_sorted_rows(store.read(sessions.SESSIONS), decimals=20) == [
        (None, -7, -7, 2, 1, 4.0, 1),
        (1, 0, 0, 1, 0, 0.0, 0),
        (2, 0, 0, 2, 2, float("inf"), 1),
        (3, None, None, 0, 1, 1.0, 1),
        (3, 9, 9, 1, 1, 2.0, 1),
        (big, big, big + 1_800, 2, 2, 0.1 + 0.2, 2),
    ]
