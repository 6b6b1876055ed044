SELECT code, country, first_token FROM ${country_entries}
