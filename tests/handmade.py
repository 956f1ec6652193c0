"""Small hand-written source tables with nulls, ties, copies and late rows.

Every row is made up for the tests. ``batch`` says in which load run a row
is first visible; it is not a source column.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

from pyspark.sql import DataFrame, SparkSession

USERS = """batch,user_id
1,u1
1,u1
1,u2
1,u3
1,u4
1,u5
2,u6
"""

LEVELS = """batch,user_id,jurisdiction,level,event_timestamp
1,u1,mx,1,2024-01-01 00:00:00
1,u1,mx,2,2024-01-03 00:00:00
1,u1,mx,2,2024-01-05 00:00:00
1,u1,ar,1,2024-01-02 00:00:00
1,u2,mx,2,2024-01-01 00:00:00
1,u2,mx,3,2024-01-04 00:00:00
1,u3,br,1,2024-01-02 12:00:00
1,u3,br,2,2024-01-02 12:00:00
1,u4,co,1,
"""

DEPOSITS = """batch,deposit_id,event_timestamp,user_id,amount,currency,tx_status
1,1,2024-01-01 10:00:00,u1,10,usd,complete
1,2,2024-01-02 10:00:00,u1,20,usd,complete
1,3,2024-01-03 00:00:00,u1,30,mxn,complete
1,4,2024-01-04 10:00:00,u1,40,usd,complete
1,5,2024-01-05 10:00:00,u1,50,usd,failed
1,5,2024-01-05 10:00:00,u1,50,usd,failed
1,6,2024-01-05 23:59:59.999999,u1,60,btc,complete
1,7,2024-01-01 10:00:00,u2,100,usd,complete
1,8,2024-01-02 10:00:00,u2,100,usd,complete
1,9,2024-01-02 10:00:00,u2,100,usd,complete
1,10,2024-01-05 10:00:00,u2,200,usd,complete
1,11,2024-01-05 11:00:00,u2,,,pending
2,12,2024-01-06 07:00:00,u4,1,usd,complete
2,13,2024-01-06 08:00:00,u4,2,usd,complete
2,14,2024-01-09 09:00:00,u6,3,usd,complete
"""

WITHDRAWALS = """batch,withdrawal_id,event_timestamp,user_id,amount,channel,currency,tx_status
1,1,2024-01-05 09:00:00,u3,5,app,mxn,complete
1,2,2024-01-05 12:00:00,u1,7,web,mxn,complete
1,3,2024-01-06 08:00:00,u3,1.123456789012345678,app,eth,complete
"""

EVENTS = """batch,event_id,event_timestamp,user_id,event_name
1,1,2024-01-01 00:00:00,u1,login
1,2,2024-01-05 23:59:59,u1,login
1,2,2024-01-05 23:59:59,u1,login
1,3,2024-01-06 00:00:00,u1,login
1,4,2024-01-03 00:00:00,u2,Login
1,5,2024-01-04 00:00:00,u2,login_api
1,6,2024-01-02 00:00:00,u3,login
"""

SCHEMAS = {
    "user_id_sample": (USERS, "batch int, user_id string"),
    "user_level_sample": (LEVELS, "batch int, user_id string, jurisdiction string, level int, "
                                  "event_timestamp timestamp_ntz"),
    "deposit_sample_data": (DEPOSITS, "batch int, deposit_id bigint, event_timestamp timestamp_ntz, "
                                      "user_id string, amount decimal(38,18), currency string, tx_status string"),
    "withdrawals_sample": (WITHDRAWALS, "batch int, withdrawal_id bigint, event_timestamp timestamp_ntz, "
                                        "user_id string, amount decimal(38,18), channel string, currency string, "
                                        "tx_status string"),
    "event_sample": (EVENTS, "batch int, event_id bigint, event_timestamp timestamp_ntz, user_id string, "
                             "event_name string"),
}


def _convert(value: str, type_name: str):
    if value == "":
        return None
    if type_name in ("int", "bigint"):
        return int(value)
    if type_name.startswith("decimal"):
        return decimal.Decimal(value)
    if type_name == "timestamp_ntz":
        return dt.datetime.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, upto_batch: int = 1, extra: list[dict] | None = None) -> DataFrame:
    text, ddl = SCHEMAS[name]
    types = [part.strip().split(" ", 1) for part in re.split(r",(?![^()]*\))", ddl)]
    rows = list(csv.DictReader(io.StringIO(text)))
    rows += [dict({k: "" for k, _ in types}, batch="1", **{k: str(v) for k, v in e.items()})
             for e in (extra or [])]
    data = [tuple(_convert(r[c], t) for c, t in types) for r in rows if int(r["batch"]) <= upto_batch]
    return spark.createDataFrame(data, ddl).drop("batch")


def sources(spark: SparkSession, upto_batch: int = 1, extra: dict[str, list[dict]] | None = None) -> dict:
    extra = extra or {}
    return {name: table(spark, name, upto_batch, extra.get(name)) for name in SCHEMAS}
