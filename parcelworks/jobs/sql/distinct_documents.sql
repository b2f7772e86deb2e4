SELECT DISTINCT property_id, address, coordinates, property_type, size_sqm, lot_size_sqm, rooms, construction_year, renovation_year, condition, features, energy_rating, energy_consumption_kwh_m2, transaction_history, proximity, neighborhood_metrics, market_trends FROM property_docs
