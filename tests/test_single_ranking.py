"""One ranking from files to a folder: same rows as over the tables, and nothing written on errors."""

from __future__ import annotations

import os

import pytest
from tweetlens.plans.single_ranking import run_ranking
from tweetlens.sources.releases import Releases
from tweetlens.sources.tables import profile_lines, tweet_lines


@pytest.fixture(scope="module")
def files(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    tweet_lines(spark, sf001).write.text(f"{folder}/tweets")
    profile_lines(spark, sf001).write.text(f"{folder}/users")
    return f"{folder}/tweets", f"{folder}/users"


@pytest.mark.parametrize("name, parameters", [("top_words", {}), ("top_days", {"k": 0}), ("top_days", {"place": "CA"}),
                                              ])
def test_wrong_parameters_write_nothing(spark, files, tmp_path, name, parameters):
    with pytest.raises(ValueError):
        run_ranking(spark, name, *files, str(tmp_path / "out"), **parameters)
    assert not os.path.exists(tmp_path / "out")


def test_readers_see_finished_versions_only(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "table"))
    assert releases.current() == {}
    first = {"rows": releases.write(spark.range(3), "rows")}
    assert releases.current() == {} and releases.publish(first, after=0) == 1
    second = {"rows": releases.write(spark.range(5), "rows")}
    assert spark.read.parquet(releases.current()["rows"]).count() == 3
    assert releases.publish(second, after=1) == 2 and releases.current() == second
    with pytest.raises(RuntimeError):
        releases.publish(first, after=1)
