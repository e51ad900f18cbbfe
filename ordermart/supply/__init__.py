"""Supply chain analysis of deliveries, purchases and stock against warehouse orders."""
