"""Check that reading history from many small files does not create unnecessary tasks."""

from chartrhyme.sources.wide_json import read_files
from tests.support import collect_sorted_rows


def test_small_files_are_read_in_one_task_per_core(spark, tmp_path):
    for number in range(200):
        (tmp_path / f"{number:03}.json").write_text(str(number))
    files_df = read_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    actual = [
        (path.rpartition("/")[2], body) for path, body in collect_sorted_rows(files_df)
    ]
    assert actual == [(f"{number:03}.json", str(number)) for number in range(200)]
