SELECT * FROM property_docs
