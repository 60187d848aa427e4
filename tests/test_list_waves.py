"""Tests for the batched writes used to merge and store similarity lists that span several tiles."""

from pathlib import Path

import numpy as np
import pytest

from reelspark.operators import tiles
from reelspark.tables import MOVIE_FACTORS, MOVIE_NEIGHBOURS, Table
from tests.comparing import collect_sorted_rows

NUMBERS_TABLE = Table("numbers", "id BIGINT")


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_shuffle_files_are_cleaned_up_between_batches(spark, store):
    initial_files = list_shuffle_files(spark)
    leftover_files = []

    def generate_batches():
        for start in (0, 10):
            yield spark.range(start, start + 10).repartition(3)
            leftover_files.append(list_shuffle_files(spark) - initial_files)

    assert collect_sorted_rows(store.replace(NUMBERS_TABLE, generate_batches())) == [
        (number,) for number in range(20)
    ]
    assert leftover_files == [set(), set()]


def test_failed_batch_preserves_existing_table(spark, store):
    def generate_batches():
        yield spark.range(5, 7)
        raise OSError("no space left")

    store.replace(NUMBERS_TABLE, spark.range(1))
    with pytest.raises(OSError, match="no space left"):
        store.replace(NUMBERS_TABLE, generate_batches())
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(0,)]
