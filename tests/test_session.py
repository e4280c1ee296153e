"""Where jobs keep their stages: the configured folder, else the warehouse."""

from canvass.session import new_folder, work_dir, write_stage


class FakeContext:
    def getCheckpointDir(self):
        return None


class FakeSession:
    """A session with only the given settings."""

    def __init__(self, **settings):
        self.conf = {key.replace("_", "."): value for key, value in settings.items()}
        self.sparkContext = FakeContext()


def test_configured_folder_wins():
    session = FakeSession(spark_checkpoint_dir="hdfs://shared/ckpt/", spark_sql_warehouse_dir="hdfs://shared/tables")
    assert work_dir(session) == "hdfs://shared/ckpt"


def test_warehouse_is_used_without_a_checkpoint_folder():
    assert work_dir(FakeSession(spark_sql_warehouse_dir="hdfs://shared/tables/")) == "hdfs://shared/tables/_stages"


def test_folders_are_new_each_time(spark):
    assert new_folder(spark, "a") != new_folder(spark, "a")


def test_written_stage_keeps_rows_and_columns(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, text string")
    stage = write_stage(rows, "stage")
    assert stage.columns == ["id", "text"]
    assert sorted(map(tuple, stage.collect())) == [(1, "a"), (2, None)]


def test_empty_stage_can_be_read(spark):
    assert write_stage(spark.createDataFrame([], "id long"), "stage").count() == 0
