"""Column functions and schema operators on small rows built here, odd ones included."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from brasa.functions import (
    canonical_units,
    format_dates,
    local_date,
    single_line,
    stringify,
    unit_codes,
)
from brasa.operators.columns import (
    MissingColumnsError,
    conform,
    ensure_date,
    first_existing,
    require_columns,
    select_curated,
)
from brasa.operators.dedup import deduplicate
from brasa.plans.pipeline import curate, normalize
from brasa.sources.stages import MissingStageError, read_stage, write_stage
from brasa.sources.timelines import ResponseError, check_responses, ingest

# Dispatch texts made up for the test, with the expected type, units and location.
GOLDEN = [
    ("SALE B-5 A 10-0-1 INCENDIO ESTRUCTURAL LOS OLMOS / EL ROBLE https://example.org/1",
     "Incendio estructural", "", "LOS OLMOS / EL ROBLE, Chile"),
    ("10–4 RESCATE VEHICULAR RUTA 68 B12 q-3", "Rescate / Atencion medica", "B-12, Q-3",
     "VEHICULAR RUTA 68 B12 q-3, Chile"),
    ("FUGA DE GAS EN CASA AV. CENTRAL 1050 H-4", "Fuga de gas", "H-4", "FUGA DE GAS EN CASA AV. CENTRAL H-4, Chile"),
    ("ATENCIÓN MÉDICA PASAJE SUR 23", "Incidente", "", "ATENCIÓN MÉDICA PASAJE SUR 23, Chile"),
    ("HUMO EN CASABLANCA B-7, RH-1", "Incendio estructural", "RH-1", "HUMO EN CASABLANCA B-7, RH-1, Chile"),
    ("10-0-1 INCENDIO", "Incendio", "", None),
    ("B-1", "Incidente", "B-1", None),
    (None, "Incidente", "", None),
    ("SALE B-1 INCENDIO FRENTE A PLAZA", "Incidente", "", "PLAZA, Chile"),
    ("INCENDIOS DE PASTIZAL bx-2 bx-2 B-1234 W-9", "Incendio forestal", "BX-2, BX-2",
     "S DE PASTIZAL bx-2 bx-2 B-1234 W-9, Chile"),
    ("PELIGRO DE DERRUMBE CALLE 2105", "Materiales peligrosos", "", "PELIGRO DE DERRUMBE CALLE 2, Chile"),
    ("COLAPSO DE MURO", "Derrumbe / Colapso", "", "COLAPSO DE MURO, Chile"),
    ("EMERGENCIA TECNICA ASCENSOR", "Emergencia tecnica", "", "TECNICA ASCENSOR, Chile"),
    ("Incendio de vehiculo Z–2", "Incendio vehicular", "Z-2", "de vehiculo Z-2, Chile"),
    # The last letter of COMPAÑÍA is not a standalone A, so the clause runs to the next one.
    ("SALE B-2 COMPAÑÍA A 10-3 INCENDIO", "Incendio", "", None),
    ("salen B7 a INCENDIO Q-2", "Incendio", "Q-2", "Q-2, Chile"),
    # No-break space after the verb: still a boundary, so the clause is cut.
    ("salen\u00a0B7 a INCENDIO", "Incendio", "", None),
    ("  INCENDIO\tEN\n\nCALLE  LARGA  ", "Incendio", "", "EN CALLE LARGA, Chile"),
]

DATES = [
    ("2024-01-15T02:59:59.000Z", dt.date(2024, 1, 14)),
    ("2024-01-15T03:00:00.000Z", dt.date(2024, 1, 15)),
    ("2024-07-15T03:59:59.000Z", dt.date(2024, 7, 14)),
    ("2024-07-15T04:00:00.000Z", dt.date(2024, 7, 15)),
    ("2024-04-07T03:00:00.000Z", dt.date(2024, 4, 6)),
    ("2024-09-08T04:00:00.000Z", dt.date(2024, 9, 8)),
    ("2024-01-15T02:59:59Z", dt.date(2024, 1, 14)),
    ("2024-01-15T05:59:59+03:00", dt.date(2024, 1, 14)),
    ("15/01/2024 02:59", None),
    ("2024-01-15 02:59:59", None),
    ("2024-02-30T10:00:00Z", None),
    (None, None),
]


def test_golden_texts(spark):
    rows = [(i, "2024-01-15T12:00:00Z", "u", g[0]) for i, g in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, created_at string, username string, text string")
    out = {r.i: r for r in normalize(df, keep=("i",)).collect()}
    for i, (_, tipo, unidades, ubicacion) in enumerate(GOLDEN):
        assert (out[i].tipo_incidente, out[i].unidades, out[i].ubicacion) == (tipo, unidades, ubicacion), i
    assert out[7].text_clean is None


@pytest.mark.parametrize("tz", ["UTC", "America/Santiago", "Asia/Tokyo"])
def test_local_date_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(s,) for s, _ in DATES], "c string")
        got = [r[0] for r in df.select(local_date(F.col("c"))).collect()]
        assert got == [d for _, d in DATES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_single_line_strips_unicode_space(spark):
    df = spark.createDataFrame([(None,), ("  a\nb\t ",), ("x",)], "t string")
    assert [r[0] for r in df.select(single_line(F.col("t"))).collect()] == ["", "a b", "x"]


def test_legacy_unit_hyphen(spark):
    df = spark.createDataFrame([("B12 Q-3 BR4",)], "t string")
    assert df.select(canonical_units(F.upper("t"), legacy=True)).first()[0] == "1-2 Q-3 1-2"
    assert df.select(unit_codes(F.col("t"))).first()[0] == ["B-12", "Q-3", "BR-4"]


def test_ensure_date_keeps_existing_nulls(spark):
    df = spark.createDataFrame([("2024-01-15T12:00:00Z", None)], "created_at string, fecha date")
    assert ensure_date(df).first().fecha is None
    assert ensure_date(df.drop("fecha")).first().fecha == dt.date(2024, 1, 15)


def test_first_existing_is_schema_level(spark):
    df = spark.createDataFrame([(None, "t")], "text_clean string, text string")
    assert df.select(first_existing(df, ["text_clean", "text"]).alias("x")).first().x is None
    assert first_existing(df, ["nope"]) is None


def test_select_curated_defaults(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "hola")], "fecha date, text string")
    row = select_curated(df).first()
    assert row.tipo_incidente == "No clasificado" and row.texto == "hola" and row.username is None
    with pytest.raises(MissingColumnsError):
        select_curated(df.drop("fecha"))


def test_conform_and_require(spark):
    df = spark.createDataFrame([("2024-13-01", "u")], "fecha string, username string")
    out = conform(df)
    assert out.columns == ["fecha", "username", "tipo_incidente", "ubicacion", "unidades", "texto"]
    assert out.first().fecha is None
    with pytest.raises(MissingColumnsError, match="unidades, texto"):
        require_columns(df, ["fecha", "unidades", "texto"])


def test_dedup_branches(spark):
    df = spark.createDataFrame(
        [("1", "a", "x"), ("1", "b", "x"), ("2", None, "y"), ("2", None, "y")], "tweet_id string, id string, t string"
    )
    assert deduplicate(df).count() == 3
    content = spark.createDataFrame(
        [(None, "u", None, "t"), (None, "u", None, "t"), (None, "u", "l", "t")],
        "fecha date, username string, ubicacion string, text_clean string",
    )
    assert deduplicate(content).count() == 2
    with pytest.raises(ValueError):
        deduplicate(spark.createDataFrame([(1,)], "x int"))


def test_curate_keeps_id_branch_when_asked(spark):
    rows = [("1", dt.date(2024, 1, 1), "u", "T", None, "", "same"), ("2", dt.date(2024, 1, 1), "u", "T", None, "", "same")]
    n = spark.createDataFrame(
        rows, "tweet_id string, fecha date, username string, tipo_incidente string, ubicacion string, "
        "unidades string, text_clean string"
    )
    assert curate(n.drop("tweet_id")).count() == 1
    assert curate(n).count() == 2


def test_text_rendering(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5), None, 3)], "fecha date, u string, k int")
    out = stringify(format_dates(df)).first()
    assert tuple(out) == ("2024-03-05", "", "3")


def test_response_failures(spark):
    # Response bodies made up for the test: a page, a cut-short page, an empty object, an error.
    rows = [
        (1, "a", 200, '{"data": [{"id": "9", "author_id": "7", "text": "x"}]}'),
        (2, "a", 200, '{"data": [{"id": "9"'),
        (3, "a", 200, "{}"),
        (4, "a", 429, '{"title": "Too Many Requests"}'),
        (5, "a", 200, None),
        (6, "a", 200, "{} more"),
        (7, "a", 200, "{}{}"),
        (8, "a", 200, "{'data': []}"),
        (9, "a", 200, "{}, {}"),
    ]
    df = spark.createDataFrame(rows, "response_id long, source_username string, status int, body string")
    bad = {r.response_id: r.reason for r in check_responses(df).collect()}
    assert bad == {2: "invalid_json", 4: "status", 5: "invalid_json", **dict.fromkeys(range(6, 10), "invalid_json")}
    with pytest.raises(ResponseError, match="HTTP"):
        check_responses(df, on_error="fail")
    profiles = spark.createDataFrame([("7", "A", "Cuenta A", True)], "id string, username string, name string, verified boolean")
    raw = ingest(df, profiles, "2024-06-01T00:00:00Z").collect()
    assert [(r.tweet_id, r.username, r.text) for r in raw] == [("9", "A", "x")]


def test_stage_round_trip_and_missing_stage(spark):
    root = tempfile.mkdtemp(prefix="stages-")
    with pytest.raises(MissingStageError, match="normalized"):
        read_stage(spark, root, "normalized")
    df = spark.createDataFrame([("a,b", None), ("", "x"), (None, ' "q"\r\n\t\\ '), ("NULL", "\r"), ("nan", "\n")], "a string, b string")
    write_stage(df, root, "t", fmt="csv")
    back = read_stage(spark, root, "t", fmt="csv", schema=StructType([StructField("a", StringType()), StructField("b", StringType())]))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
