from tessera.plans import logs, movies, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_lookup_is_an_equi_join_without_python(spark, sf001):
    for df in [logs.run_visits_by_province(spark, sf001), logs.run_ip_range_matches(spark, sf001)]:
        plan = plan_text(df)
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan
        assert "EvalPython" not in plan


def test_jobs_stay_in_the_jvm_and_prune_columns(spark, sf001):
    df = movies.run_most_rated(spark, sf001)
    plan = plan_text(df)
    assert "EvalPython" not in plan and "NestedLoop" not in plan
    words = text.run_word_count(spark, sf001)
    assert "EvalPython" not in plan_text(words)
    scan = movies.rated(spark.read.parquet(f"{sf001}/ratings.parquet")).select("movie_id")
    explained = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating)]" in explained
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in explained
