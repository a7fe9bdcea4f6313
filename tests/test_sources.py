"""CSV readers and writer, customer file contract, table folder."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from cardlens.sources import csv_files, customer_file
from cardlens.sources.schemas import CUSTOMER_FIELDS
from cardlens.sources.tables import MissingInputError, TableFolder


def test_csv_round_trip_keeps_text_exactly(spark):
    rows = [("A", 'Old Mill, "Salon" & Sons', "NA"), ("B", "  padded  ", None), ("C", "", "x")]
    df = spark.createDataFrame(rows, "id string, merchant string, city string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out.csv")
    csv_files.write_csv(df, path, single_file=True)
    back = csv_files.read_csv_strings(spark, path, ["id", "merchant", "city"])
    got = {r.id: (r.merchant, r.city) for r in back.collect()}
    assert got["A"] == ('Old Mill, "Salon" & Sons', "NA")
    assert got["B"] == ("  padded  ", None)
    assert got["C"][1] == "x" and got["C"][0] in ("", None)


def test_typed_csv_reader_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "rules.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('mcc,label,category\n0742,"Vets, Animal Care",Pets\n5411,Grocers,Grocery\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("mcc", "label", "category")])
    got = {r.mcc: r.label for r in csv_files.read_csv_typed(spark, path, schema).collect()}
    assert got == {"0742": "Vets, Animal Care", "5411": "Grocers"}


def test_customer_file_contract(spark):
    cols = list(CUSTOMER_FIELDS) + ["extra"]
    rows = [tuple(["K1"] + [None] * 24 + ["e"]), tuple([None] * 26), tuple(["K1"] + ["Y"] * 24 + [None])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    loaded = customer_file.load_customer_file(df)
    assert loaded.columns == list(CUSTOMER_FIELDS)
    assert loaded.count() == 2
    with pytest.raises(customer_file.ContractError):
        customer_file.conform_columns(df.drop("age"), CUSTOMER_FIELDS)


def test_missing_input_is_reported_before_reading(spark):
    folder = TableFolder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(MissingInputError):
        folder.require("card_transactions")
