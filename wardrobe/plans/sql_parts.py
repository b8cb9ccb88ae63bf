"""Reusable SQL text for reference queries (DuckDB dialect).

The reference queries beside each plan state, in plain SQL over the raw tables,
what the plan returns; tests run them in DuckDB on small tables and compare. These
fragments are the shared definitions: parsed rental dates and prices, and the
current version of each rental.
"""

# Rental start text -> timestamp at 00:00, only for real ISO days.
PARSED_DAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d') END"
)

# Decimal-comma price text -> DECIMAL(10,2), null when malformed or too large.
PARSED_PRICE_SQL = (
    "CASE WHEN regexp_full_match({c}, '-?[0-9]+(,[0-9]{{1,2}})?') "
    "THEN TRY_CAST(replace({c}, ',', '.') AS DECIMAL(10,2)) END"
)


def parsed_day(c: str) -> str:
    return PARSED_DAY_SQL.format(c=c)


def parsed_price(c: str) -> str:
    return PARSED_PRICE_SQL.format(c=c)


# Latest delivered version of each rental, raw values.
CURRENT_RENTALS_SQL = """
SELECT * FROM rentals
QUALIFY row_number() OVER (
  PARTITION BY rental_id
  ORDER BY received_at DESC, price DESC NULLS LAST, rented_at DESC NULLS LAST,
           event_name DESC NULLS LAST, due_at DESC NULLS LAST,
           employee_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
"""

# Current rentals with parsed start and price.
CURRENT_TYPED_RENTALS_SQL = f"""
SELECT rental_id, {parsed_day('rented_at')} AS rented_at, due_at, event_name,
       {parsed_price('price')} AS price, employee_id, customer_id, received_at
FROM ({CURRENT_RENTALS_SQL}) cur
"""
