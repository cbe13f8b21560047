-- same as: facts_under_concept
