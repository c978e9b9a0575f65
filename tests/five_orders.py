"""A synthetic export of five orders whose expected results can be calculated by hand."""

from __future__ import annotations

from pathlib import Path

# Covers an overnight delivery, a late delivery on the estimated date, a cancelled order, a delivery before the
# purchase for an unknown customer, an invalid timestamp and an exact duplicate. The first item row of o1 is
# neither item 1 nor the most expensive, and the first item row of o2 has no product ID.
CSV_FILES = {
    "orders": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 23:00:00,2018-01-02 01:00:00,2018-01-10 00:00:00
o2,c2,delivered,2018-01-15 10:00:00,2018-01-20 09:00:00,2018-01-20 00:00:00
o3,c1,canceled,2018-01-15 12:00:00,,2018-01-30 00:00:00
o4,c9,delivered,2018-04-01 10:00:00,2018-04-01 09:00:00,2018-04-01 09:00:00
o5,c2,shipped,bad,,
o1,c1,delivered,2018-01-01 23:00:00,2018-01-02 01:00:00,2018-01-10 00:00:00
""",
    "order_items": """\
order_id,order_item_id,product_id,seller_id,price,freight_value
o1,2,p2,s2,30.00,3.00
o1,1,p1,s1,60.00,7.00
o2,1,,s1,20.00,2.00
o2,2,p1,s2,25.00,3.00
o4,1,p3,s1,,
""",
    "payments": """\
order_id,payment_type,payment_installments,payment_value
o1,voucher,1,40.00
o1,credit_card,3,60.00
o2,boleto,1,50.00
o3,boleto,1,20.00
o4,,1,
""",
    "reviews": "order_id,review_score\no1,5\no1,4\no2,1\no4,\n",
    "customers": """\
Customer ID,customer-unique-id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01310," sao paulo ",SP
c2,u2,22041,rio," RJ"
""",
    "products": "product_id,product_category_name\np1,livros\np2,jogos\np3,\n",
    "category_translation": "product_category_name,product_category_name_english\nlivros,books\n",
}

HOLIDAYS_JSON = '[{"date": "2018-01-01", "name": " New Year "}, {"date": "2018-02-30", "name": "Bad date"}]'


def write_files(folder: Path, without: str = "", **extra_records: str) -> Path:
    """Write the export and ``holidays.json``, leaving one table out or adding records to some."""
    folder.mkdir(parents=True)
    (folder / "holidays.json").write_text(HOLIDAYS_JSON)
    for table, text in CSV_FILES.items():
        if table != without:
            (folder / f"{table}.csv").write_text(text + extra_records.get(table, ""))
    return folder
