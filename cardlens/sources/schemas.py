"""Column contracts of the bronze inputs."""

from __future__ import annotations

# The 14 fields of a card transaction export record, in file order.
TRANSACTION_FIELDS: tuple[str, ...] = (
    "address", "city_state", "mcc", "merchant", "txn_code", "txn_code_desc",
    "txn_type", "txn_type_desc", "txn_number", "amount", "txn_date",
    "time_hhmmss", "recurring", "customer_id",
)

# Delivery columns that travel with each bronze transaction row.
DELIVERY_FIELDS: tuple[str, ...] = ("export_file", "received_at")

# The 25 fields of a customer record, in file order.
CUSTOMER_FIELDS: tuple[str, ...] = (
    "customer_id", "individual", "age", "gender", "industry_code",
    "customer_since", "tenure_years", "tenure_extra_months",
    "svc_wealth", "svc_payroll", "svc_merchant", "svc_treasury", "svc_pling",
    "svc_able", "time_deposit", "deposit", "loan", "credit_card", "atm_card",
    "debit_card", "n_checking", "n_time_deposits", "n_loans", "n_credit_cards",
    "primary_flag",
)

# The fields of a code dictionary file and of a category rule file.
CODE_FIELDS: tuple[str, ...] = ("mcc", "txn_count", "label")
RULE_FIELDS: tuple[str, ...] = ("mcc", "label", "category")

SERVICE_FLAGS: tuple[str, ...] = (
    "svc_wealth", "svc_payroll", "svc_merchant", "svc_treasury", "svc_pling", "svc_able",
)
PRODUCT_FLAGS: tuple[str, ...] = (
    "debit_card", "atm_card", "deposit", "loan", "credit_card", "time_deposit",
)
SMALLINT_FIELDS: tuple[str, ...] = (
    "age", "tenure_years", "tenure_extra_months",
    "n_checking", "n_time_deposits", "n_loans", "n_credit_cards",
)
ACCOUNT_COUNTS: tuple[str, ...] = ("n_checking", "n_time_deposits", "n_loans", "n_credit_cards")


def _strings(names: tuple[str, ...]) -> str:
    return ", ".join(f"{n} string" for n in names)


# Declared schemas of the input tables, so scans never infer them.
INPUT_SCHEMAS: dict[str, str] = {
    "card_transactions": _strings(TRANSACTION_FIELDS) + ", export_file string, received_at timestamp",
    "later_transactions": _strings(TRANSACTION_FIELDS) + ", export_file string, received_at timestamp",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "customer_records": _strings(CUSTOMER_FIELDS),
    "segment_members": "customer_id string, cluster int, cluster_name string",
    "mcc_codes": "mcc string, txn_count string, label string",
    "category_rules": "mcc string, label string, category string",
    "label_overrides": "mcc string, label string",
    "code_page_text": "page bigint, text string",
    "code_page_rows": "page bigint, position int, cells array<string>",
}
