"""Run settings: markers, patterns and business constants kept in one place."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Config:
    # Merchant marker: payment register rows carry it in their eighth field.
    marker: str = "shop.example"
    # Landing layout: inbox folder, legacy folder and the file-name pattern.
    inbox_prefix: str = "inbox/"
    legacy_prefix: str = "legacy/"
    name_glob: str = "*payreg*"
    # Payment system id written to bills linked to a provider payment.
    payment_system_id: int = 3
    # Order status meaning "paid".
    paid_status: int = 2
    # Orders below this number are not checked against fiscal receipts.
    min_order: int = 70520
    # Archive retention in whole days.
    retention_days: int = 60

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT = Config()

# Header labels of the registers: payment date and refund date.
PAYMENT_DATE_LABEL = "Дата платежей:"
REFUND_DATE_LABEL = "Дата возвратов:"

# First words of a register's title line, and the labels of its number and its stated rows.
PAYMENT_TITLE = "РЕЕСТР ПЛАТЕЖЕЙ"
REFUND_TITLE = "РЕЕСТР ВОЗВРАТОВ"
REGISTER_NO_LABEL = "№ "
PAYMENT_ROWS_LABEL = "Число платежей: "
REFUND_ROWS_LABEL = "Число возвратов: "

# Notice labels, each at the start of a line and followed by its value.
NOTICE_ID_LABEL = "Извещение № "
NOTICE_TS_LABEL = "Время платежа: "
NOTICE_AMOUNT_LABEL = "Сумма: "
NOTICE_TXN_LABEL = "Номер транзакции: "
NOTICE_UID_LABEL = "Идентификатор клиента: "
NOTICE_ORDER_LABEL = "Номер в магазине: "
NOTICE_LABELS = (
    NOTICE_ID_LABEL,
    NOTICE_TS_LABEL,
    NOTICE_AMOUNT_LABEL,
    NOTICE_TXN_LABEL,
    NOTICE_UID_LABEL,
    NOTICE_ORDER_LABEL,
)
# Text that marks a message as a payment notice.
NOTICE_MARKER = "Извещение №"
# Currency suffix the notice amount line must end with.
NOTICE_AMOUNT_SUFFIX = " RUB"
# Receipt item line: name, a space, quantity, '*', price, then the rouble suffix.
ITEM_LINE_PATTERN = r"^(.*) (.*)\*(.*) руб\."
# Substring that marks a refund register row.
REFUND_MARKER = "REF"

# Row timestamps are day.month.year hour:minute:second; header dates day.month.year.
DATE_FORMAT = "dd.MM.yyyy"
