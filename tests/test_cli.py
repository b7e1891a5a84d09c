"""The command line: job discovery and parameter parsing."""

from __future__ import annotations

from feedreel.__main__ import batch_jobs, parse_params, stream_job_names


def test_parameters_are_typed():
    assert parse_params(["include_adult=false", "days=7", "value=Some Title", "as_of=2024-03-01", "n=-3"]) == {
        "include_adult": False,
        "days": 7,
        "value": "Some Title",
        "as_of": "2024-03-01",
        "n": -3,
    }


def test_jobs_are_discovered():
    jobs = batch_jobs()
    assert {"curate_movie_catalog", "genre_rollup_counts", "pages_to_refetch", "near_duplicate_titles"} <= set(jobs)
    assert "stream_curate_catalog" in stream_job_names() and "stream_curate_raw" in stream_job_names()
