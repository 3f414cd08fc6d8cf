from reelmine import cli
from tests.conftest import tables_dir


def test_cli_runs_a_job_with_parameters(spark, out_dir, capsys):
    code = cli.main(
        ["frequent_itemsets", "--tables", tables_dir("sf0.001"), "--out", out_dir, "--show", "2", "min_support=20", "max_size=2"]
    )
    assert code == 0
    assert "items" in capsys.readouterr().out
    sizes = {r.size for r in spark.read.parquet(f"{out_dir}/itemsets").select("size").distinct().collect()}
    assert sizes <= {1, 2} and 1 in sizes


def test_cli_lists_only_jobs():
    jobs = cli._jobs()
    assert "pagerank" in jobs and "stream_out_degrees" in jobs and "ingest_rating_lines" in jobs
    assert "feed_lines" not in jobs and "run_pagerank" not in jobs
