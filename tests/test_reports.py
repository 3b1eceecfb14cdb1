"""End-to-end tests for the report views, the saved summary and the CLI commands."""

import gzip

import pytest

from edgelog.cli import main
from edgelog.plans.settings import AS_OF, SITE
from edgelog.reports import summary, views, weekly
from edgelog.schema import STAR_TABLES
from edgelog.site import Site
from edgelog.warehouse.star import Star
from tests.support import log_line, query, read_rows, collect_sorted, utc, write_tables


def test_path_rules(spark):
    # Flags per path: (is_article, is_article_or_feed, is_ignored_error, is_scan_target).
    expected = {
        "/WRITING/a/": (True, True, False, False),
        "/writing/": (False, False, False, False),
        "/writing/a": (False, False, False, False),
        "/reading/": (True, True, False, False),
        "/reading/index.xml": (False, True, False, False),
        "/wp-admin/": (False, False, True, True),
        "/wpx": (False, False, True, False),
        "/shell.PHP": (False, False, True, True),
        "/shellXphp": (False, False, False, False),
        None: (None, None, None, None),
    }
    paths = spark.createDataFrame([(path,) for path in expected], "url_path string")
    rules = (
        SITE.is_article,
        SITE.is_article_or_feed,
        SITE.is_ignored_error,
        SITE.is_scan_target,
    )
    actual = collect_sorted(
        paths.withColumns({rule.__name__: rule() for rule in rules})
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_reports_use_custom_site_patterns(spark, odd):
    site = Site(
        "news.example.net",
        article_paths=("/tags/",),
        probe_agents=(),
        spoofed_agents=(),
    )
    star = Star.from_export(spark, odd, site)
    (tags,) = query(
        odd,
        """SELECT count(*) AS n FROM {{ spelled_out }} WHERE url_path = '/tags/'
           AND status <> 404 AND user_agent IS NOT NULL AND time > '2024-01-24'""",
    )
    weekly_facts = weekly.get_last_week_facts(star, AS_OF)
    assert collect_sorted(weekly.top_articles(star, weekly_facts)) == [
        (1, "/tags/", tags["n"])
    ]
    referers = collect_sorted(
        weekly.top_referers(star, weekly_facts, limit=100), "top_referer"
    )
    assert referers and not any("news" in referer.lower() for (referer,) in referers)


def test_weekly_reports_handle_week_boundary_ties_and_duplicate_labels(spark, tmp_path):
    long_path = "/writing/" + "x" * 60
    paths = [
        "/writing/b/",
        "/writing/a/",
        f"{long_path}1/",
        f"{long_path}2/",
        "/writing/old/",
    ]
    hits = [(path_id, "2024-01-25", 200, 0) for path_id in (0, 0, 1, 2, 3)]
    hits += [(1, "2024-01-24 00:00:01", 200, 0), (4, "2024-01-24", 200, 0)]
    hits += [(3, "2024-02-01", 500, 0), (2, "2024-01-25", 404, 0)]
    hits += [(2, "2024-01-25", 200, 1), (2, "2024-01-25", 200, None)]
    folder = write_tables(
        tmp_path,
        paths=[{"id": path_id, "path": path} for path_id, path in enumerate(paths)],
        user_agents=[
            {"id": 0, "user_agent": ""},
            {"id": 1, "user_agent": "BlackBox/1"},
        ],
        requests=[
            {"id": request_id, "url_path": path_id, "request_start_time": utc(time)}
            | {"response_status": status, "user_agent": agent_id}
            for request_id, (path_id, time, status, agent_id) in enumerate(hits)
        ],
    )
    star = Star.from_export(spark, folder, SITE)
    weekly_facts = weekly.get_last_week_facts(star, AS_OF)
    assert collect_sorted(weekly.non_404_traffic(star, weekly_facts)) == [(7,)]
    ranking = [
        (1, "/writing/a/", 2),
        (2, "/writing/b/", 2),
        (3, long_path, 2),
        (4, long_path, 1),
    ]
    assert collect_sorted(weekly.top_articles(star, weekly_facts)) == ranking
    assert collect_sorted(weekly.top_errors(star, weekly_facts)) == [
        (1, 500, long_path, 1)
    ]


def test_sql_exposes_star_tables_and_views_with_identical_columns(spark, odd):
    star = Star.from_export(spark, odd, SITE)
    view_columns = {
        tuple(spark.table(view).columns) for view in views.register_views(star, AS_OF)
    }
    assert [len(columns) for columns in view_columns] == [14]
    for table in STAR_TABLES:
        actual = collect_sorted(
            views.run_sql(star, AS_OF, f"SELECT count(*) FROM {table}")
        )
        assert actual == [(len(read_rows(odd, table)),)]


def test_write_summary_overwrites_previous_summary(spark, odd, tmp_path):
    star = Star.from_export(spark, odd, SITE)
    assert (
        summary.build_overview(
            summary.write_summary(star, AS_OF, str(tmp_path))
        ).count()
        > 2
    )
    summary.write_summary(star, utc("3000-01-01"), str(tmp_path))
    overview = summary.build_overview(summary.open_summary(spark, str(tmp_path)))
    assert collect_sorted(overview, "report", "count") == [
        ("article_views", 0),
        ("non_404_traffic", 0),
    ]


def test_cli_commands(spark, odd, tmp_path, capsys):
    landing = tmp_path / "landing"
    root = str(tmp_path / "root")
    output = str(tmp_path / "output")
    landing.mkdir()
    (landing / "a.gz").write_bytes(gzip.compress(log_line(ispID=77).encode()))
    site_args = ["--site", "blog.example.org", "--as-of", "2024-01-31"]

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="no warehouse"):
        run_cli("summary", root, output, *site_args)
    assert "/writing/post/" in run_cli(
        "refresh", str(landing), root, output, "--feeds", odd, *site_args
    )
    assert "total=0" in run_cli("ingest", str(landing), root)
    assert "Newcomer" in run_cli(
        "sql", root, "SELECT asn_name FROM recent_articles", *site_args
    )
    run_cli(
        "sql",
        root,
        "SELECT status FROM r",
        "--save",
        str(tmp_path / "answer"),
        *site_args,
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "answer"))) == [(200,)]
    assert "date=2024-01-25" in run_cli(
        "expire", root, "--days", "1", "--as-of", "2024-01-31"
    )
    assert "/writing/post/" not in run_cli("summary", root, output, *site_args)
