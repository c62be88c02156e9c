"""Check that a multi-step job retains only the scratch tables from its latest step."""

import pytest

from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.scratch import ScratchSteps, stage_table


def is_stored(frame):
    files = frame.inputFiles()
    return all(map(FileSystem(frame.sparkSession, files[0]).exists, files))


def test_step_deletes_only_previous_step_tables(spark):
    staged_dfs = [stage_table(spark.range(3)).frame]
    steps = ScratchSteps(spark)
    for _ in range(3):
        with steps.step():
            staged_dfs.append(
                stage_table(staged_dfs[-1].selectExpr("id + 10 AS id")).frame
            )
    assert list(map(is_stored, staged_dfs)) == [True, False, False, True]
    assert sorted(row.id for row in staged_dfs[-1].collect()) == [30, 31, 32]


def test_failed_step_preserves_input_for_retry(spark):
    steps = ScratchSteps(spark)
    with steps.step():
        input_df = stage_table(spark.range(3)).frame
    with pytest.raises(TimeoutError), steps.step():
        raise TimeoutError
    outside_step_df = stage_table(input_df).frame
    with steps.step():
        assert stage_table(input_df).rows == 3
    assert is_stored(outside_step_df) and not is_stored(input_df)


def test_release_rejects_unmanaged_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="made for itself"):
        FileSystem(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()
