"""Domain constants of the outlet survey and the consumer app.

Every operator takes these as default arguments, so a deployment with other brands, packages
or areas passes its own lists instead of editing code.
"""

from __future__ import annotations

# The fifteen survey brand flag columns, in survey order.
BRAND_COLUMNS = [
    "coca_cola", "pepsi", "bigi", "rc_cola", "seven_up", "fanta", "sprite", "la_casera",
    "schweppes", "fayrouz", "mirinda", "mountain_dew", "teem", "american_cola", "product_others",
]

# Package flag columns, in survey order.
PACKAGE_COLUMNS = ["pet_bottle_50cl_1l", "glass_bottle_35cl_60cl", "can_33cl"]

# Display flag columns, in survey order.
DISPLAY_COLUMNS = ["on_shelf_carton", "in_refrigerator_cooler", "on_display_stand"]

FLAG_COLUMNS = BRAND_COLUMNS + DISPLAY_COLUMNS + PACKAGE_COLUMNS

# Shelf-leader aliases: title-cased free-text label -> survey brand column.
LEADER_ALIASES = {
    "Coke": "coca_cola",
    "Coca Cola": "coca_cola",
    "Coca-Cola": "coca_cola",
    "Pepsi": "pepsi",
    "Bigi": "bigi",
    "Rc": "rc_cola",
    "Rc Cola": "rc_cola",
    "7Up": "seven_up",
    "Fanta": "fanta",
    "Sprite": "sprite",
    "La Casera": "la_casera",
    "Schweppes": "schweppes",
    "Fayrouz": "fayrouz",
    "Mirinda": "mirinda",
    "Mountain Dew": "mountain_dew",
    "Teem": "teem",
    "American Cola": "american_cola",
    "Others": "product_others",
}

# Stock condition -> stock score used by the synthetic footfall target; anything else scores 1.
STOCK_WEIGHTS = {
    "Well stocked": 3.0,
    "Partially stocked": 2.0,
    "Almost empty": 1.0,
    "Out of stock": 0.0,
    "Not Applicable": 1.0,
}
STOCK_WEIGHT_DEFAULT = 1.0

# Survey drink taxonomy (category, brand columns in ranking tie order).
SURVEY_TAXONOMY = [
    ("Cola", ["coca_cola", "pepsi", "bigi", "rc_cola", "american_cola"]),
    ("Fruit Soda", ["fanta", "mirinda", "sprite", "la_casera", "seven_up"]),
    ("Other", ["schweppes", "fayrouz", "mountain_dew", "teem", "product_others"]),
]

# App seed brand list (name, category), in seed order.
SEED_BRANDS = [
    ("Coca-Cola", "cola"),
    ("Pepsi", "cola"),
    ("American Cola", "cola"),
    ("RC Cola", "cola"),
    ("Fanta", "fruit soda"),
    ("Mirinda", "fruit soda"),
    ("La Casera", "fruit soda"),
    ("Sprite", "fruit soda"),
    ("Teem", "fruit soda"),
    ("Bigi", "other"),
    ("Mountain Dew", "other"),
    ("7Up", "other"),
    ("Schweppes", "other"),
    ("Fayrouz", "other"),
]

# Multi-word answers protected before splitting the raw combined-response text.
PRODUCT_PHRASES = ["American Cola", "RC Cola", "La Casera", "Mountain Dew"]
DISPLAY_PHRASES = [
    "With consumer (actively being consumed)",
    "On shelf/carton",
    "In refrigerator/cooler",
    "On display stand",
]
PACKAGE_PHRASES = ["PET bottle (50cl/1L)", "Glass bottle (35cl/60cl)", "Can (33cl)"]

# Text that a CSV export reader treats as a missing value (compared exactly, untrimmed).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Point given to anyone who lives outside the surveyed city.
OUTSIDE_AREA = "Outside Lagos"
OUTSIDE_POINT = (5.0, 3.5)

EARTH_RADIUS_KM = 6371.0

# Number of positional fields in a raw survey export line.
EXPORT_FIELDS = 36

# Raw export field positions (1-based) used by the cleaning steps.
POS_LATITUDE = 2
POS_LONGITUDE = 3
POS_OUTLET_TYPE = 4
POS_PRODUCTS = 5
POS_DISPLAYS = 21
POS_PACKAGES = 27
POS_STOCK_CONDITION = 32
POS_SHELF_LEADER = 33

STOCK_LABEL_WELL = "Well stocked"
STOCK_LABEL_PARTIAL = "Partially stocked"
