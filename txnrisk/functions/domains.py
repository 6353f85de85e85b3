"""Value domains of the feeds."""

# Merchant categories, in the feed's order.
CATEGORIES = (
    "retail", "grocery", "restaurant", "gas_station", "online_marketplace",
    "electronics", "travel", "entertainment", "healthcare", "subscription_service",
    "luxury_goods", "gambling", "digital_goods", "money_transfer", "jewelry",
)

# Country codes used by the feeds (UK is not ISO 3166).
COUNTRIES = ("US", "CA", "UK", "DE", "FR", "BR", "MX", "IN", "CN", "NG", "RU", "JP", "AU")

# Payment channels and currencies.
CHANNELS = ("online", "in_store", "atm", "contactless")
CURRENCIES = ("USD", "CAD", "GBP", "EUR")

# Final resolutions of fraud reports.
RESOLUTIONS = ("confirmed_fraud", "false_alarm")
CONFIRMED = "confirmed_fraud"
