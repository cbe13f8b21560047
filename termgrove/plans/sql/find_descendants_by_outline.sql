-- same as: find_descendants
