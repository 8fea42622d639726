import os
import sys
import tempfile
from pathlib import Path

import pytest

os.environ.setdefault("TZ", "UTC")
ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from civicbeat.session import build_session

    scratch = tempfile.mkdtemp(prefix="civicbeat-test-")
    session = build_session(
        app_name="civicbeat-tests", master="local[8]", shuffle_partitions=8, driver_memory="8g",
        extra={"spark.checkpoint.dir": f"{scratch}/shared"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="civicbeat-case-")
