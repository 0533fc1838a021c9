"""Report categories of points of interest, assigned from their map class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered category rules: the first list holding the class wins. Matching is
# exact and case-sensitive; 'helth and beauty' is the label as reported.
POI_CATEGORY_RULES = [
    ("shop", ["beauty_shop", "beverages", "bicycle_shop", "bookshop", "clothes", "computer_shop",
              "department_store", "furniture_shop", "gift_shop", "outdoor_shop", "shoe_shop", "sports_shop",
              "stationery", "toy_shop", "video_shop"]),
    ("bar and restaurants", ["bakery", "bar", "butcher", "cafe", "fast_food", "food_court", "greengrocer",
                             "kiosk", "restaurant"]),
    ("helth and beauty", ["clinic", "community_centre", "doctors", "hairdresser", "hospital", "nursing_home",
                          "optician", "pharmacy", "veterinary"]),
    ("culture", ["archaeological", "arts_centre", "artwork", "memorial", "monument", "museum", "theatre"]),
    ("service", ["atm", "bicycle_rental", "car_rental", "car_wash", "drinking_water", "guesthouse", "hostel",
                 "laundry", "newsagent", "post_box", "post_office", "recycling", "recycling_clothes",
                 "recycling_glass", "recycling_paper", "shelter", "telephone", "toilet", "tourist_info",
                 "vending_any", "vending_machine", "waste_basket", "water_well", "wayside_shrine"]),
    ("public area", ["attraction", "bench", "dog_park", "fountain", "mall", "market_place", "park",
                     "picnic_site", "pitch", "playground", "viewpoint"]),
    ("education", ["college", "kindergarten", "library", "school", "university"]),
    ("purchase", ["car_dealership", "florist", "hotel", "jeweller", "travel_agent"]),
    ("leisure", ["cinema", "nightclub", "pub"]),
    ("sport", ["sports_centre", "swimming_pool"]),
]

OTHER_CATEGORY = "Other"

# Every category label, in the order the rules list them, then the fallback.
CATEGORY_LABELS = [label for label, _ in POI_CATEGORY_RULES] + [OTHER_CATEGORY]


def poi_category(fclass: Column, rules=None, default: str = OTHER_CATEGORY) -> Column:
    """Category of a map class: the first rule list holding it, else ``default`` (NULL included)."""
    expr = None
    for label, values in rules or POI_CATEGORY_RULES:
        cond = fclass.isin(values)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def poi_category_sql(fclass: str) -> str:
    """The same rule as a DuckDB CASE expression."""
    parts = []
    for label, values in POI_CATEGORY_RULES:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"WHEN {fclass} IN ({listed}) THEN '{label}'")
    return f"CASE {' '.join(parts)} ELSE '{OTHER_CATEGORY}' END"
