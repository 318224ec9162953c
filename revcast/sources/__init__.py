"""Where data comes from and where it goes: input tables, the landing object
store, CSV objects, the forecast service, the raw archive and the stored
staging and model tables."""
