"""Explicit schemas for all source data from the bank. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping

TRANSACTIONS = {
    "id": "bigint",
    "date": "timestamp_ntz",
    "client_id": "bigint",
    "card_id": "bigint",
    "amount": "string",
    "use_chip": "string",
    "merchant_id": "bigint",
    "merchant_city": "string",
    "merchant_state": "string",
    "zip": "double",
    "mcc": "bigint",
    "errors": "string",
}
USERS = {
    "id": "bigint",
    "current_age": "bigint",
    "retirement_age": "bigint",
    "birth_year": "bigint",
    "birth_month": "bigint",
    "gender": "string",
    "address": "string",
    "latitude": "double",
    "longitude": "double",
    "per_capita_income": "string",
    "yearly_income": "string",
    "total_debt": "string",
    "credit_score": "bigint",
    "num_credit_cards": "bigint",
}
CARDS = {
    "id": "bigint",
    "client_id": "bigint",
    "card_brand": "string",
    "card_type": "string",
    "card_number": "string",
    "expires": "string",
    "cvv": "string",
    "has_chip": "string",
    "num_cards_issued": "bigint",
    "credit_limit": "string",
    "acct_open_date": "string",
    "year_pin_last_changed": "bigint",
    "card_on_dark_web": "string",
}
MCC_CODES = {"mcc_code": "bigint", "mcc_description": "string"}
LABEL = {"transaction_id": "bigint", "label": "string"}
CONVERTED_LABELS = {"transaction_id": "bigint", "is_fraud": "bigint"}
DOCUMENTS = {"doc_id": "bigint", "body": "string"}

# Every feed message starts with these columns. For a given record, a higher message_id means a newer version.
MESSAGE = {"message_id": "bigint", "sent_at": "timestamp_ntz"}

TABLES = {
    "raw_transactions": TRANSACTIONS,
    "raw_users": USERS,
    "raw_cards": CARDS,
    "mcc_codes": MCC_CODES,
    "fraud_labels": {"entry_no": "bigint", **LABEL},
    "transaction_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "label_documents": DOCUMENTS,
    "mcc_documents": DOCUMENTS,
    "transaction_feed": MESSAGE | TRANSACTIONS,
    "label_feed": MESSAGE | LABEL,
    "user_feed": MESSAGE | USERS,
    "card_feed": MESSAGE | CARDS,
}


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )
