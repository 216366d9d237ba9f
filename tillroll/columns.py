"""Column names and data types shared across modules."""

# Sales
DATE = "ss_sold_date_sk"
TIME = "ss_sold_time_sk"
ITEM = "ss_item_sk"
CUSTOMER = "ss_customer_sk"
STORE = "ss_store_sk"
PROMOTION = "ss_promo_sk"
TICKET = "ss_ticket_number"
QUANTITY = "ss_quantity"
UNIT_PRICE = "ss_sales_price"
DISCOUNT = "ss_ext_discount_amt"
COST = "ss_ext_wholesale_cost"
TAX = "ss_ext_tax"
COUPON = "ss_coupon_amt"
NET_PAID = "ss_net_paid"
NET_PAID_INC_TAX = "ss_net_paid_inc_tax"
RECEIVED_AT = "received_at"

MEASURES = (QUANTITY, NET_PAID, NET_PAID_INC_TAX)
# The composite key of a sale, and the value columns used by rankings.
SALE_KEY = (TICKET, ITEM)
SALE_VALUES = (DATE, STORE, *MEASURES)

# Store dimension
STORE_DIM_KEY = "s_store_sk"
BUSINESS_ID = "s_store_id"
FLOOR_SPACE = "s_floor_space"

# Text
LINE = "line"

# Results
TOTAL = "total"
RANK = "place"
PERIOD = "period"
MONTH = "sale_month"
WEEK = "week_start"
SALE_ROWS = "sale_rows"
LAST_RECEIVED = "last_received_at"

# Decimal types for individual amounts and aggregated totals, respectively.
AMOUNT_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"
