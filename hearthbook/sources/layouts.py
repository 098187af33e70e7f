"""Built-in statement layouts supported by the ledger.

Other accounts' statements also load, and appear in the ledger if their rules define a mapping.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from hearthbook.sources import tables
from hearthbook.sources.tables import Table


@dataclass(frozen=True)
class AccountLayout:
    """An account's target table and its mapping to the transaction schema.

    ``columns`` maps each stored column to its source column in the statement.
    The other fields are SQL expressions over the stored columns.
    """

    table: Table
    columns: dict[str, str] = field(compare=False)
    label: str = "account"
    merchant: str = "description"
    amount: str = "amount"
    category: str = "category"
    note: str = "note"


MAIN_CARD = "amexcc"
MARKETPLACE = "amazon"
MARKETPLACE_CATEGORY = "AMAZON"
DIGITAL_ORDERS = "amazon_digital"
AGGREGATOR = "mint"
PEER_WALLET = "venmo"
HOME_LOAN = "chasemo"
CHECKING = "psecuch"
DEPOSIT_ACCOUNTS = (CHECKING, "psecudr", "psecuxd", "psecupe")

_CREDIT_UNION_COLUMNS = {
    "tx_date": "Date",
    "description": "Transaction Description",
    "balance": "Balance",
    "category": "Category",
    "note": "Note",
}
_DEPOSIT_COLUMNS = {
    **_CREDIT_UNION_COLUMNS,
    "amount": "Amount",
    "check_misc": "Check/Misc. ",
}

# Source column names match each institution's export. Outflows are negative, except for orders.
LAYOUTS = {
    MAIN_CARD: AccountLayout(
        tables.CARD_ROWS,
        {
            "tx_date": "Date",
            "description": "Description",
            "card_member": "Card Member",
            "account_no": "Account #",
            "amount": "Amount",
            "note": "Extended Details",
            "category": "Category",
        },
        amount="-amount",
    ),
    "chasecc": AccountLayout(
        tables.CARD_ROWS,
        {
            "tx_date": "Transaction Date",
            "post_date": "Post Date",
            "description": "Description",
            "category": "Category",
            "amount": "Amount",
            "note": "Memo",
        },
    ),
    "citicc": AccountLayout(
        tables.CARD_ROWS,
        {
            "tx_date": "Date",
            "description": "Description",
            "debit": "Debit",
            "credit": "Credit",
        },
        amount="-coalesce(nullif(debit, 0), credit)",
        category="NULL",
        note="NULL",
    ),
    "psecucc": AccountLayout(
        tables.CARD_ROWS,
        {
            **_CREDIT_UNION_COLUMNS,
            "principal": "Principal",
            "interest": "Interest",
            "fees": "Fees",
        },
        amount="-(principal + interest + fees)",
    ),
    "amexsv": AccountLayout(
        tables.BANK_ROWS,
        {"tx_date": "Date", "description": "Type", "amount": "Amount"},
        category="NULL",
        note="NULL",
    ),
    CHECKING: AccountLayout(tables.BANK_ROWS, _DEPOSIT_COLUMNS),
    "psecudr": AccountLayout(tables.BANK_ROWS, _DEPOSIT_COLUMNS),
    "psecuxd": AccountLayout(tables.BANK_ROWS, _DEPOSIT_COLUMNS),
    "psecupe": AccountLayout(tables.BANK_ROWS, _DEPOSIT_COLUMNS, label=f"'{CHECKING}'"),
    HOME_LOAN: AccountLayout(
        tables.BANK_ROWS,
        {
            "tx_date": "Date",
            "description": "Description",
            "amount": "Amount",
            "unapplied": "Unapplied",
            "balance": "Balance",
        },
        category="NULL",
        note="NULL",
    ),
    PEER_WALLET: AccountLayout(
        tables.WALLET_ROWS,
        {
            "payment_ref": "ID",
            "tx_date": "Datetime",
            "tx_type": "Type",
            "note": "Note",
            "from_name": "From",
            "to_name": "To",
            "amount": "Amount (total)",
            "tip": "Amount (tip)",
            "tax": "Amount (tax)",
            "fee": "Amount (fee)",
            "destination": "Destination",
        },
        merchant="coalesce(nvl2(amount, if(amount < 0, to_name, from_name), NULL), destination)",
        category="tx_type",
    ),
    "paypal": AccountLayout(
        tables.WALLET_ROWS,
        {
            "tx_date": "Date",
            "tx_time": "Time",
            "contact_name": "Name",
            "tx_type": "Type",
            "amount": "Amount",
            "balance": "Balance",
        },
        merchant="coalesce(contact_name, tx_type)",
        category="tx_type",
        note="NULL",
    ),
    AGGREGATOR: AccountLayout(
        tables.AGGREGATOR_ROWS,
        {
            "tx_date": "Date",
            "description": "Description",
            "original_description": "Original Description",
            "amount": "Amount",
            "tx_type": "Transaction Type",
            "category": "Category",
            "account_name": "Account Name",
            "label_text": "Labels",
            "note": "Notes",
        },
        label="account_name",
        merchant="original_description",
        amount="if(tx_type = 'debit', -amount, amount)",
        note="""trim(concat_ws(
            ', ', nvl(description, ''), nullif(label_text, ''), nullif(note, '')))""",
    ),
    MARKETPLACE: AccountLayout(
        tables.ORDER_ROWS,
        {
            "order_ref": "Order ID",
            "tx_date": "Order Date",
            "purchase_order": "Purchase Order Number",
            "unit_price": "Unit Price",
            "unit_price_tax": "Unit Price Tax",
            "shipping_charge": "Shipping Charge",
            "total_discounts": "Total Discounts",
            "total_owed": "Total Owed",
            "shipment_subtotal": "Shipment Item Subtotal",
            "shipment_subtotal_tax": "Shipment Item Subtotal Tax",
            "quantity": "Quantity",
            "ship_date": "Ship Date",
            "product_name": "Product Name",
        },
        merchant="product_name",
        amount="total_owed",
        category=f"'{MARKETPLACE_CATEGORY}'",
        note="concat(purchase_order, ', ', order_ref)",
    ),
    DIGITAL_ORDERS: AccountLayout(
        tables.DIGITAL_ROWS,
        {
            "asin": "ASIN",
            "product_name": "ProductName",
            "order_ref": "OrderId",
            "tx_date": "OrderDate",
            "fulfilled_date": "FulfilledDate",
            "original_quantity": "OriginalQuantity",
            "quantity_ordered": "QuantityOrdered",
            "our_price": "OurPrice",
            "list_price": "ListPriceAmount",
            "list_price_tax": "ListPriceTaxAmount",
            "gift_message": "GiftMessage",
        },
        merchant="product_name",
        amount="our_price",
        category="NULL",
        note="concat(asin, ', ', order_ref, ', ', nvl(gift_message, ''))",
    ),
}

# Placeholder for all accounts whose ledger mapping is defined by rules.
CONFIGURED_ACCOUNT = "<configured>"
VIEW_LAYOUTS = {
    **LAYOUTS,
    CONFIGURED_ACCOUNT: AccountLayout(tables.MAPPED_ROWS, {}, label="label"),
}

LEDGER_ACCOUNTS = tuple(
    account for account in VIEW_LAYOUTS if account != DIGITAL_ORDERS
)
CASH_ACCOUNTS = tuple(account for account in LEDGER_ACCOUNTS if account != MARKETPLACE)
