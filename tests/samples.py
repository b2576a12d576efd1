"""Sample input rows for the tests. All names, addresses and malformed values are synthetic."""

from datetime import datetime

from tests.support import make_customer_file, delivery, make_stock_file

# A dataset small enough to verify by hand: seven sales lines on four invoices.
SMALL_BUSINESS = {
    "raw_geography": [
        (" Boston ", "MA", "02134", "East"),
        ("Boston", "MA", "02134", "East"),
        ("Austin", "TX", "73301", "South"),
        ("Reno", "NV", None, "West"),
    ],
    "raw_retail": [
        ("C1", "Ana Diaz", "1980-03-15", "BOSTON", "ma", "99999"),
        ("C2", "Bo Li", "n/a", "Reno", "NV", "89501"),
    ],
    "raw_wholesale": [("W1", "Acme LLC", "Austin", "TX", "73301")],
    "raw_employees": [
        (" E1 ", "Sam Roe", " female", "Sales", "03/15/2001", "13/45/1970", "College"),
    ],
    "raw_products": [
        ("P1", "Diet Cola", "1 Liter"),
        ("P2", "Root Beer", "330 cm3 can"),
        ("P3", "Orange Juice", "2 Liter"),
    ],
    "raw_holidays": [
        ("DATE", "HOLIDAY"),
        ("37257.75", "New Year"),
        ("39807", "Christmas"),
    ],
    "raw_prices": [
        ("P1", "2006-01-01", "10.00"),
        ("P1", "2007-01-01 18:00:00", "10.01"),
        ("P2", "2006-06-01", "2.50"),
        ("P3", "2009-01-01", "1.2345"),
        ("P9", "2006-01-01", "1.00"),
    ],
    "raw_discounts": [
        ("2007-01-01", "2007-01-31", "100.10", "5"),
        ("2006-12-01", "2007-01-01", "50", "3"),
        ("2009-01-01", "2009-06-30", "20", "10"),
        ("2006-01-01", None, "0", "50"),
    ],
    "raw_sales": [
        ("I1", "2006-03-01", "C1", "E1", "P1", "2", "West"),
        ("I1", "2006-03-01", "C1", "E1", "P2", "4", "West"),
        ("I2", "2007-01-01 09:00:00", "W1", "E1", "P1", "10", "West"),
        ("I3", "2009-06-30", "C2", "E7", "P2", "4", "West"),
        ("I3", "2009-06-30", "C2", "E7", "P3", "4", "West"),
        ("I3", "2009-06-30", "C2", "E7", "P9", "6", "West"),
        ("I4", "2009-07-01", "C8", "E1", "P1", "3", "West"),
    ],
    "raw_stock": [
        ("01/05/2002 11:59:00 p.m.", "P1", "40"),
        ("01/20/2002 08:00:00 a.m.", "P1", "25"),
        ("01/20/2002 08:00:00 a.m.", "P9", "7"),
    ],
}


def make_extract_row(
    row_id: int,
    extract_day: int,
    invoice: str | None,
    sale_date: str | None,
    product: str,
    units: int | None,
) -> tuple:
    """Build a `billing_extract` row extracted on the given day of September 2009."""
    sold_at = datetime.fromisoformat(sale_date) if sale_date else None
    source = "historical" if sold_at and sold_at.year < 2009 else "current"
    return (
        row_id,
        source,
        datetime(2009, 9, extract_day),
        invoice,
        sold_at,
        "C1",
        "E1",
        product,
        units,
        "East",
    )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build edge-case rows per table: overflows, ties, blanks, near-duplicates and overlong text."""
    long_id = "L" * 49 + " X"
    long_city = "C" * 99 + " tail"

    def make_sale(invoice, sale_date, product, units, customer="X1", employee="Y1"):
        return invoice, sale_date, customer, employee, product, units, " east"

    return {
        "raw_geography": [
            ("Twin", "Oddland", "001", "East"),
            ("TWIN", "oddland ", "001", "West"),
            ("Twin", "Oddland", "a02", "east"),
            ("Unknown", "Unknown", "Unknown", "Unknown"),
            ("", "", "", ""),
            ("Ab", "Oddland", "003", "South"),
            (long_city, "Oddland", "004", "South"),
            (None, "Oddland", "005", "South"),
        ],
        "raw_retail": [
            ("X1", "Twin Buyer", "2000-2-29", " twin", "ODDLAND", "A02"),
            ("x1 ", "Twin Buyer", None, "Nowhere", "Oddland", "001"),
            ("Unknown", "Unknown", "20301231", "unknown", "unknown", None),
            (" ", "No Id", "1/2/1903 noon", "", "", ""),
            ("X2", None, None, "Twin\t", "Oddland", None),
            ("X3", "Long Street", "19800230", long_city, "Oddland", "004"),
            ("X4", "Short Street", None, "ñ", "Oddland", "003"),
            (None,) * 6,
        ],
        "raw_wholesale": [("X1", "Twin Buyer", "Ab", "Oddland", "a02"), (None,) * 5],
        "raw_employees": [
            ("Y1", "Odd Seller", "é", None, "2/30/2001", "1/5/1970 8:00", " "),
            (" y1", "Odd Seller", None, "trainee", "37257", None, None),
            ("Unknown", "N" * 160, "", "", "", "", ""),
            (None,) * 7,
        ],
        "raw_products": [
            ("Q1", "Chocolate Classic", "250 ml"),
            (" q1", "Water", "Keg"),
            ("Q2", "x" * 160 + " red bull zero", "Lata\n330 cc"),
            ("Q3", "", ""),
            (long_id, "Lime Soda", "1.5 L"),
            (None,) * 3,
        ],
        "raw_holidays": [
            ("3.8e4", ""),
            ("38001", None),
            ("1e400", "Never"),
            ("-1e9", "Long ago"),
            ("38002d", "Typo"),
            ("\t38003", "Tabbed"),
        ],
        "raw_prices": [
            ("Q1", "1900-1-1", "0"),
            ("Q1", "2003-01-01", ".5"),
            ("q1 ", "2003-1-1 23:00", "1.99985"),
            ("Q1", "2003-06-01", None),
            ("Q1", "2003-07-01", "-2."),
            ("Q1", "9999-12-31", "7"),
            ("Q2", "2003-01-01", "99999999.9999"),
            ("Q2", "2003-02-01", "99999999.99995"),
            ("Q3", "2002-01-01", "1.9999"),
            ("Q3", "2004-01-01", "1e2"),
            ("", "2003-01-01", "1"),
            ("L" * 49, "2003-01-01", "1"),
            (None,) * 3,
        ],
        "raw_discounts": [
            ("2002-02-01", "2002-02-01", "1.9999", "0.25"),
            ("2002-03-02", "2002-03-03", "0", "40"),
            ("2003-01-03", "2003-01-03", "0", "999.99"),
            ("2003-01-04", "2003-01-04", "0", "1000"),
            ("2003-07-01", "2003-07-31", "-100", "-12.5"),
            ("1800-01-01", "1950-01-01", "0", "9"),
            ("2050-01-01", "9999-12-31", "-50", "10"),
            (None,) * 4,
        ],
        "raw_sales": [
            make_sale("ROUND", "2002-02-01", "Q3", "1"),
            make_sale(
                "AROUND",
                "2002-03-01",
                "Q3",
                "1",
                customer="Unknown",
                employee="unknown",
            ),
            make_sale("around ", "2002-03-04", "Q3", "1", customer=""),
            make_sale("TIES", "2003-02-28", "q1", "+3"),
            make_sale("NULL PRICE", "2003-06-15", "Q1", "3"),
            make_sale("NEGATIVE", "2003-07-15", "Q1", "3"),
            make_sale("FITS", "2003-01-02", "Q2", "100"),
            make_sale("HUGE GROSS", "2003-01-02", "Q2", "2147483647"),
            make_sale("HUGE GROSS", "2003-01-02", "Q3", "1"),
            make_sale("HUGE DISCOUNT", "2003-01-03", "Q2", "11"),
            make_sale("NULL PERCENT", "2003-01-04", "Q3", "5"),
            make_sale("HUGE LITRES", "2002-06-01", "Q1", "-2147483648"),
            make_sale("ANCIENT", "1900-01-01", "Q1", "1"),
            make_sale("FUTURE", "2090-01-01", "Q1", "1"),
            make_sale("I" * 60, "2003-03-03", "L" * 49, "1"),
            make_sale("", "2003-03-03", "  ", "1"),
            make_sale("BAD", "2003-03-03T10:00", "Q3", "1"),
            make_sale("BAD", "2003-03-03\n", "Q3", "1"),
            make_sale("BAD", "2003-03", "Q3", "1"),
            make_sale("BAD", " 2003-3-3 ", "Q3", "2147483648"),
            make_sale("BAD", "2003-03-03", "Q3", "\t1"),
            make_sale("BAD", "2003-03-03", " Q3", "١"),
            (None,) * 7,
            (None,) * 7,
        ],
        "raw_stock": [
            ("1/1/2003 12:00:01 A.M.", "Q1", "2147483647"),
            ("1/2/2003 12:30:00 p.m.", "Q1", "-2147483648"),
            ("1/2/2003 12:30:00 p.m.", "q1", "5"),
            ("1/2/2003 11:30:00 a.m.", "Q1", "6"),
            ("12/31/2009 13:00:00 p.m.", "Q2", "0"),
            ("1/1/2010  01:00:00 p.m.", "Q2", "1"),
            ("2/29/2003", "Q3", "1"),
            ("1/1/03", " ", "1"),
            (None,) * 3,
        ],
        "billing_extract": [
            make_extract_row(-1, 1, "ties", "2009-03-08 02:30:00.999999", "Q3", 1),
            make_extract_row(-2, 2, "TIES ", "2009-03-08 02:30:00", "Q1", -4),
            make_extract_row(-3, 2, "TIES", "2003-01-05", "Q1", 9),
            make_extract_row(-4, 1, "ROUND", None, "Q3", None),
            make_extract_row(2**40, 1, None, "2009-01-01", "", 0),
        ],
        "inbound_files": [
            delivery("cr.txt", "regions", b"\rA|B|1|\r\r \rcut|off"),
            delivery("bytes.txt", "products", b"H\nZ1\tbad \xff\xc3\tKeg \xe2\x82"),
            delivery("empty.txt", "stock", b""),
            delivery("header.txt", "stock", make_stock_file()),
            delivery(
                "twice-1.txt",
                "stock",
                make_stock_file("1/1/2003;q1;1", "1/1/2003;q1;1", "x;Z;y"),
            ),
            delivery(
                "twice-2.txt",
                "stock",
                make_stock_file("1/1/2003;q1;1", "1/1/2003;q1;1", "x;Z;y"),
            ),
            delivery(
                "late.txt",
                "stock",
                make_stock_file("1/1/2010;Q2;1", "1/1/2009;Q2;1", ";;"),
            ),
            delivery(
                "blank.xml",
                "retail",
                make_customer_file({"customer_id": " ", "full_name": "A"}),
            ),
            delivery("other.bin", "invoices", b"\x00"),
        ],
    }
