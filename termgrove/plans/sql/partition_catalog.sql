-- same as: publish_catalog
