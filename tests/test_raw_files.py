"""Raw files: quoted values survive, and missing files or columns end the load."""

import os

import pytest

from cardlens.plans.workspace import new_folder
from cardlens.sources.csv_files import write_csv
from cardlens.sources.customer_file import ContractError
from cardlens.sources.raw_files import RawFiles, bronze_table, load_bronze_files, read_lines, read_quoted_csv
from cardlens.sources.schemas import CUSTOMER_FIELDS
from cardlens.sources.tables import MissingInputError

TAIL = "0,POS PURCHASE,DB,Debit Card,000000000001,12.50,2025-11-20,93015,N,K1"


def delivery(spark, codes_header="mcc,txn_count,label"):
    files = RawFiles.below(new_folder(spark, "delivery"))
    os.makedirs(files.exports)
    with open(f"{files.exports}/one.txt", "w", newline="") as out:
        out.write(f"1 Elm,TOWNME,5411,Shop,{TAIL}\r\n\nTRAILER\rX,1\n")
    customer = ["  007 ", "a,b", 'say "x"', "two\nlines", "cr\r\nlf"] + [""] * (len(CUSTOMER_FIELDS) - 5)
    write_csv(spark.createDataFrame([tuple(customer), (None,) * 25, ("",) * 25], ", ".join(f"{c} string" for c in CUSTOMER_FIELDS)), files.customers)
    for path, text in (files.codes, f'{codes_header}\n0742,1,"Vet, ""Inc"""\n'), (files.rules, "mcc,label,category\n0742,,Pets\n0742,,Pets\n"):
        with open(path, "w") as out:
            out.write(text)
    return files


def test_values_survive_and_blank_rows_go(spark):
    out = new_folder(spark, "bronze-test")
    profile = {(r.table_name, r.column_name): (r.row_count, r.filled, r.characters) for r in load_bronze_files(spark, delivery(spark), out).collect()}
    (customer,) = bronze_table(spark, out, "customers").collect()
    assert list(customer)[:6] == ["  007 ", "a,b", 'say "x"', "two\nlines", "cr\r\nlf", None]
    assert [tuple(r) for r in bronze_table(spark, out, "mcc_mapping").collect()] == [("0742", "1", 'Vet, "Inc"')]
    assert [tuple(r) for r in bronze_table(spark, out, "category_rules").collect()] == [("0742", None, "Pets")] * 2
    (row,) = bronze_table(spark, out, "transactions").collect()
    assert (row.address, row.mcc, row.customer_id) == ("1 Elm", "5411", "K1")
    assert [r.line for r in bronze_table(spark, out, "rejected_lines").collect()] == ["TRAILER\rX,1"]
    assert profile["customers", "customer_id"] == (1, 1, 6) and profile["category_rules", "label"] == (2, 0, 0)
    assert len(profile) == 14 + 25 + 3 + 3


def test_missing_files_and_columns_are_errors(spark):
    files, out = delivery(spark, codes_header="mcc,count,label"), new_folder(spark, "bronze-missing")
    with pytest.raises(ContractError, match="txn_count"):
        load_bronze_files(spark, files, out)
    with pytest.raises(MissingInputError, match="absent"):
        load_bronze_files(spark, RawFiles(f"{files.exports}/absent", files.customers, files.codes, files.rules), out)
    assert not os.path.exists(out)


def test_lines_are_read_in_order_from_many_small_blocks(spark):
    path = new_folder(spark, "lines")
    os.makedirs(path)
    lines = [f"line {n}" * (n % 7) for n in range(5000)]
    with open(f"{path}/a.txt", "w") as out:
        out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = [r.line for r in read_lines(spark, path).orderBy("file", "block", "line_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == lines


def test_csv_with_other_line_ends(spark):
    path = new_folder(spark, "windows") + ".csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write('a,b\r\n1,"x\r\ny"\r\n')
    assert [tuple(r) for r in read_quoted_csv(spark, path, "\r\n").collect()] in ([("1", "x\r\ny")], [("1", "x\ny")])
