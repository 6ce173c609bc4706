"""The star schema restated in plain SQL (DuckDB dialect).

This is an independent statement of the normalization, dimension replay
and key resolution rules, used by the tests as a second opinion on the
DataFrame plans.  It ends with the common table expressions ``dim_sku``,
``dim_retailer``, ``resolved`` and ``facts`` over the raw tables
``sku_stage``, ``retailer_stage`` and ``demand_stage``; a query appends its
own ``SELECT``.
"""

WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def key_sql(col: str) -> str:
    return f"nullif(upper(trim({col}, {WS})), '')"


def _fold(col: str) -> str:
    return f"lower(regexp_replace({col}, '[\\s-]', '', 'g'))"


def pack_sql(col: str) -> str:
    return (f"CASE {_fold(col)} WHEN 'carton' THEN 'Carton' WHEN 'multipack' THEN 'Multipack' "
            f"WHEN 'single' THEN 'Single' END")


def _label(col: str, values: list[str]) -> str:
    cases = " ".join(f"WHEN '{v.lower().replace('-', '')}' THEN '{v}'" for v in values)
    return f"CASE {_fold(f'trim({col}, {WS})')} {cases} ELSE trim({col}, {WS}) END"


SKU_ATTRS = ("brand, segment, category, avg_price, avg_delivery_days, units_per_pack, "
             "packs_per_pallet, units_per_pallet, weight_lbs_per_pallet, requires_refrigeration, "
             "shelf_life_days")
RETAILER_ATTRS = ("customer_id, customer_name, us_region, channel, n_stores, contract_start_date, "
                  "annual_revenue_potential, account_status")


def _struct(attrs: str) -> str:
    return "struct_pack(" + ", ".join(f"{a.strip()} := {a.strip()}" for a in attrs.split(",")) + ")"


def _unpack(attrs: str) -> str:
    return ", ".join(f"attrs.{a.strip()} AS {a.strip()}" for a in attrs.split(","))


SKU_NORMALIZED_SQL = f"""
sku_n AS (
  SELECT {key_sql('sku')} AS sku, {pack_sql('pack_type')} AS pack_type, {SKU_ATTRS}, file_date
  FROM sku_stage),
sku_acc AS (
  SELECT file_date, sku, pack_type, any_value(attrs) AS attrs
  FROM (SELECT *, {_struct(SKU_ATTRS)} AS attrs FROM sku_n
        WHERE sku IS NOT NULL AND length(sku) <= 50 AND pack_type IS NOT NULL)
  GROUP BY file_date, sku, pack_type
  HAVING count(DISTINCT attrs) = 1)"""

RETAILER_NORMALIZED_SQL = f"""
ret_n AS (
  SELECT {key_sql('retailer_id')} AS retailer_id, customer_id, customer_name,
         {_label('us_region', ['Midwest', 'Northeast', 'South', 'West'])} AS us_region,
         {_label('channel', ['Retail', 'Discount', 'E-commerce', 'Wholesale', 'Convenience'])} AS channel,
         n_stores, contract_start_date, annual_revenue_potential,
         {_label('account_status', ['Active', 'Inactive'])} AS account_status, file_date
  FROM retailer_stage),
ret_acc AS (
  SELECT file_date, retailer_id, any_value(attrs) AS attrs
  FROM (SELECT *, {_struct(RETAILER_ATTRS)} AS attrs FROM ret_n
        WHERE retailer_id IS NOT NULL AND length(retailer_id) <= 50
          AND (customer_name IS NULL OR length(customer_name) <= 300))
  GROUP BY file_date, retailer_id
  HAVING count(DISTINCT attrs) = 1)"""

STAR_SQL = f"""WITH
{SKU_NORMALIZED_SQL.strip()},
sku_fold AS (
  SELECT sku, pack_type, arg_max(attrs, file_date) AS attrs, max(file_date) AS last_fd,
         min(file_date) AS first_fd
  FROM sku_acc GROUP BY sku, pack_type),
dim_sku AS (
  SELECT CAST(row_number() OVER (ORDER BY first_fd, sku, pack_type) AS BIGINT) AS sku_key,
         sku, pack_type, {_unpack(SKU_ATTRS)},
         CAST(last_fd AS TIMESTAMP) + INTERVAL 2 HOUR AS load_date
  FROM sku_fold),
{RETAILER_NORMALIZED_SQL.strip()},
ret_fold AS (
  SELECT retailer_id, arg_max(attrs, file_date) AS attrs, max(file_date) AS last_fd,
         min(file_date) AS first_fd
  FROM ret_acc GROUP BY retailer_id),
dim_retailer AS (
  SELECT CAST(row_number() OVER (ORDER BY first_fd, retailer_id) AS BIGINT) AS retailer_key,
         retailer_id, {_unpack(RETAILER_ATTRS)},
         CAST(last_fd AS TIMESTAMP) + INTERVAL 2 HOUR AS load_date
  FROM ret_fold),
resolved AS (
  SELECT d.*, s.sku_key, r.retailer_key
  FROM (SELECT *, {key_sql('sku')} AS k_sku, {pack_sql('pack_type')} AS k_pack,
               {key_sql('retailer_id')} AS k_ret FROM demand_stage) d
  LEFT JOIN dim_sku s ON s.sku = d.k_sku AND s.pack_type = d.k_pack
  LEFT JOIN dim_retailer r ON r.retailer_id = d.k_ret),
facts AS (
  SELECT date, sku_key, retailer_key, units_sold, delivered_qty, pallets_shipped,
         weight_lbs_shipped, stock_available, avg_price, revenue, promotion_flag,
         avg_delivery_days
  FROM resolved
  WHERE date IS NOT NULL AND sku_key IS NOT NULL AND retailer_key IS NOT NULL)
"""


def star_query(select_sql: str) -> str:
    """A full statement: the star expressions followed by ``select_sql``."""
    return STAR_SQL + select_sql
