"""The session and the data folders that the tests share."""

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ordersieve.session import build_session, scoped_settings
from ordersieve.settings import MIN_SLICE_ROWS
from ordersieve.sources.schemas import TABLE_SCHEMAS
from ordersieve.sources.storage import new_temp_folder
from ordersieve.sources.stored_table import StoredTable
from tests.shops import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Small test tables are sliced and salted just as huge ones are.
            MIN_SLICE_ROWS.name: "1",
            # Half an hour off the full hour and with daylight saving: no result may depend on the zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Make every join take the way that it takes when its dimension is huge."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    """The text of a frame's physical plan."""

    def explain(frame: DataFrame) -> str:
        frame.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def work_of(spark: SparkSession) -> Callable[[Callable[[], object]], Counter]:
    """The rows that all Spark jobs of an action have ``read`` from files and ``shuffled``."""
    context = spark.sparkContext
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()

    def measure(action: Callable[[], object]) -> Counter:
        context.setLocalProperty("spark.jobGroup.id", group := uuid.uuid4().hex)
        try:
            action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
        work = Counter()
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            if tracker.getStageInfo(stage_id):
                metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
                work.update(
                    read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
                )
        return work

    return measure


@pytest.fixture
def stop_at_write() -> Callable[[int], AbstractContextManager]:
    """A block that must fail, because its n-th write to a stored table stops halfway."""

    @contextmanager
    def stopping(number: int) -> Iterator[None]:
        write, numbers = StoredTable._write, count(1)

        def write_or_stop(table, first, last, rows):
            if next(numbers) != number:
                return write(table, first, last, rows)
            folder = Path(new_temp_folder(f"{table.folder}/layer={first}-{last}"))
            folder.mkdir(parents=True, exist_ok=True)
            # A corrupt file, made up for the test.
            (folder / "part-00000.parquet").write_text("cut short")
            raise InterruptedError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", write_or_stop)
            yield

    return stopping


@pytest.fixture
def losses(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Forget all that the executor holds after each count, measurement and checkpoint, and list those steps."""
    context = spark.sparkContext._jsc
    frame_type = type(spark.range(1))
    hit = []
    environment = context.sc().env()

    def followed_by_loss(action):
        def run(*args, **kwargs):
            result = action(*args, **kwargs)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for rdd_id in context.getPersistentRDDs():
                environment.blockManager().master().removeRdd(rdd_id, True)
            hit.append(action.__name__)
            return result

        return run

    for name in ("count", "first", "checkpoint"):
        monkeypatch.setattr(
            frame_type, name, followed_by_loss(getattr(frame_type, name))
        )
    return hit
