import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from foldwise.session import local_session

    s = local_session(cores=8, shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def duck(data_root):
    import duckdb

    def connect(sf: str):
        con = duckdb.connect()
        for t in ["wine_samples", "wine_holdout", "lens_exams", "abalone_specimens", "car_evaluations", "mushroom_specimens", "code_maps"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root / sf / (t + '.parquet')}')")
        return con

    return connect
