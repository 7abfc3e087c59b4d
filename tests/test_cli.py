"""The command line finds every job and runs one."""

from tillroll.__main__ import job_table


def test_job_table_lists_jobs():
    jobs = job_table()
    for name in ("build_sales_warehouse", "load_users", "sales_share_by_store_type", "nearest_store",
                 "stream_clean_orders", "capitalize"):
        assert name in jobs


def test_cli_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    import os
    from tillroll.__main__ import main
    from tillroll.sources.sinks import read_table
    out = os.path.join(scratch, "cli-stores-by-country")
    main(["stores_by_country", sf001, "--output", out])
    written = {r.country_code: r.total_no_stores for r in read_table(spark, out).collect()}
    assert written and all(v >= 0 for v in written.values())
    main(["stores_by_country", sf001, "--output", out])
