import pytest

from shelfline.session import build_session, temporary_settings
from shelfline.sources import files
from shelfline.sources.snapshots import Snapshot
from tests import awkward_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "shelfline-tests",
        4,
        {"spark.sql.warehouse.dir": warehouse, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset large enough for model training and for covering every kind of data quality issue."""
    return support.get_data_dir("sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample, tmp_path_factory) -> str:
    """A data directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return sample
    write_tables = (
        awkward_tables.write_awkward
        if request.param == "awkward"
        else awkward_tables.write_empty
    )
    return write_tables(tmp_path_factory.mktemp(request.param))


@pytest.fixture
def output(spark, tmp_path) -> Snapshot:
    """An empty snapshot root."""
    return Snapshot.latest(spark, str(tmp_path / "output"))


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the next commit fail just ``"before"`` or ``"after"`` it publishes its manifest."""
    original_publish = files.publish_text

    def inject_failure(when: str) -> None:
        def failing_publish(*args):
            monkeypatch.setattr(files, "publish_text", original_publish)
            if when == "after":
                original_publish(*args)
            raise ConnectionError("staged crash")

        monkeypatch.setattr(files, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture(params=["whole files", "split files"])
def whole_or_split_files(request, spark):
    """Run the test with CSV files read whole, then split into many partitions and Arrow batches like large files."""
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with temporary_settings(
        spark, split_settings if request.param == "split files" else {}
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins, so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
