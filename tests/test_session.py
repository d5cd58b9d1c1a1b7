from hexcast import session


def test_workspaces_live_under_the_checkpoint_folder(spark):
    base = session.shared_dir(spark)
    a, b = session.new_workspace(spark, "x"), session.new_workspace(spark, "x")
    assert a != b and a.startswith(base + "/hexcast/x-") and b.startswith(base + "/hexcast/x-")


def test_utc_and_repeated_json_keys(spark):
    session.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    # a made-up payload with a repeated key: the last value wins instead of failing the job
    row = spark.sql("""SELECT from_json('{"a": "1", "a": "2"}', 'map<string,string>') AS m""").first()
    assert row.m == {"a": "2"}
