import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from customer_value.sources.tables import MissingColumnError, MissingTableError, read_source


def snap(cust, day, x):
    return (cust, x, x, Decimal(x), 1, 1, 1, dt.date.fromisoformat(day))


def month_files(path, month):
    folder = os.path.join(path, f"snapshot_month={month}")
    return sorted(os.listdir(folder))


def test_source_registry_errors(spark):
    from tests.compare import data_dir

    folder = data_dir("sf0.001")
    with pytest.raises(MissingTableError, match="cm_customer_lifetime_v3"):
        read_source(spark, folder, "customer_mart", "customer_lifetime")
    with pytest.raises(MissingTableError, match="nope"):
        read_source(spark, folder, "order_mart", "nope")
    assert read_source(spark, folder, "order_mart", "order_summary").columns == ["id_customer", "order_date", "sales_ar"]


def test_missing_column_is_named(spark):
    from customer_value.sources.tables import require_columns

    df = spark.createDataFrame([(1,)], "a INT")
    with pytest.raises(MissingColumnError, match="'b'"):
        require_columns(df, ["a", "b"])


def test_publish_table_with_labels_and_comments(spark):
    from customer_value.sources.typed import publish_table, schema_name

    location = tempfile.mkdtemp(prefix="publish-")
    df = spark.createDataFrame([("CU1", 3)], "id_customer STRING, r_score BIGINT")
    name = publish_table(
        spark, df, location, schema_name("biz_rfm", "sandbox_x"), "rfm",
        labels={"owner": "analytics", "env": "dev"},
        table_comment="Scores per customer",
        column_comments={"r_score": "1 is the worst recency band"},
    )
    assert name == "biz_rfm__sandbox_x.rfm"
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["label.owner"] == "analytics" and props["label.env"] == "dev"
    described = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert described["r_score"] == "1 is the worst recency band"
    assert spark.table(name).count() == 1
    assert schema_name("biz_rfm", "main") == "biz_rfm"


def test_table_names_from_data_cannot_leave_the_location(spark):
    from customer_value.sources.typed import publish_table

    with pytest.raises(ValueError, match="valid table name"):
        publish_table(spark, spark.range(1), tempfile.mkdtemp(), "routed__../../x", "rfm")
