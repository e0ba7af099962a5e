import os
import tempfile

import duckdb
import pytest

from aerolake.session import build_session, ensure_checkpoint_dir


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "aerolake-tests", shuffle_partitions=4, driver_memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="aerolake-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


# Ranges, models and a weather site made up for the tests, for jobs to which the stored tables give nothing to do.
MORE_ROWS = {
    "device_ranges": """SELECT * FROM t UNION ALL BY NAME SELECT * FROM (VALUES
        (901, 9, 4000001, NULL, NULL, 'HourlyV4', '{"args": [], "kwargs": {"mobile": false}}', 'all'),
        (902, 9, 4000000, TIMESTAMPTZ '2024-04-01 10:30:00+00', TIMESTAMPTZ '2024-06-01 10:30:00+00', 'HourlyV4', '{"args": [], "kwargs": {}}', 'all'),
        (903, 9, 3000001, NULL, TIMESTAMPTZ '2024-06-01 00:00:00+00', 'Demo', '{"args": [], "kwargs": {"device_name": "unit"}}', 'all'),
        (904, 9, 0, TIMESTAMPTZ '2024-11-10 00:00:00+00', NULL, 'Station', '{"args": [], "kwargs": {"site_code": "BL1"}}', 'no2'),
        (905, 9, 4000001, NULL, NULL, 'HourlyV4Calibrated', '{"args": [], "kwargs": {"no2_models": "fleet-2024", "pm10_models": "gone"}}', 'NO2'))
        v(range_id, experiment_id, device_id, start_timestamp, end_timestamp, loader, loader_args, species)""",
    "calib_models": """SELECT * FROM t UNION ALL BY NAME SELECT 'v3-linear' AS model_set, id AS device_id, 'NO2' AS species,
        ['no2_w', 'no2_a', 'm_no2', 'humidity', 'temp'] AS features, [0.1, -0.05, 0.2, 0.3, 0.01] AS coefficients,
        4.5 AS intercept, false AS log_target, 'later' AS lag_direction FROM (VALUES (3000001), (3000002), (3000999)) v(id)""",
    "feed_docs": """SELECT * FROM t UNION ALL BY NAME SELECT 900001 AS doc_id, 'weather_sites' AS feed, 'sitelist' AS request,
        TIMESTAMPTZ '2024-11-30 00:00:00+00' AS fetched_at, '{"Locations": {"Location": [{"id": "9001", "name": "Near", "latitude": "51.45",
        "longitude": "-0.1"}, {"id": "9002", "name": "Far", "latitude": "52.9", "longitude": "-0.1"}]}}' AS body""",
}


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Folder of the tables of a scale; "more" is the odd tables with :data:`MORE_ROWS`."""
    more = tmp_path_factory.mktemp("more")
    for name in os.listdir(data_dir("odd")):
        stored = os.path.join(data_dir("odd"), name)
        select = MORE_ROWS.get(name.removesuffix(".parquet"))
        if select:
            t = duckdb.read_parquet(stored)  # the queries name it
            duckdb.sql(select).write_parquet(str(more / name))
        else:
            os.symlink(stored, more / name)
    return lambda scale: str(more) if scale == "more" else data_dir(scale)
