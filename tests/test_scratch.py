import pytest

from stridelake.lake import Lake
from stridelake.queries import models
from stridelake.scratch import materialize, results_scope
from tests.builders import local_path


def get_input_files(df):
    return [local_path(uri) for uri in df.inputFiles()]


def test_scope_cleans_up_only_its_own_results(spark, odd_folder):
    unscoped_df = materialize(spark.range(3))
    with results_scope(spark):
        with results_scope(spark):
            inner_df = materialize(spark.range(4))
        similar_df = models.comparable_workouts(spark, odd_folder)
        scratch_paths = [
            path
            for path in get_input_files(similar_df)
            if not path.is_relative_to(odd_folder)
        ]
        assert scratch_paths and inner_df.count() == 4
        scratch_paths += [
            *get_input_files(inner_df),
            local_path(Lake.temporary(spark).root),
        ]
        assert all(path.exists() for path in scratch_paths)
    assert not any(path.exists() for path in scratch_paths)
    assert (unscoped_df.count(), materialize(spark.range(5)).count()) == (3, 5)


def test_scope_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), results_scope(spark):
        scope_dir = get_input_files(materialize(spark.range(3)))[0].parents[2]
        raise KeyError
    materialize(spark.range(3))
    assert not scope_dir.exists()
