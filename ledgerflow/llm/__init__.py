"""Training-data preparation: filtering, de-duplication, extraction, mixing and packing."""
