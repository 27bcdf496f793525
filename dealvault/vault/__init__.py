"""The staging layer and the Data Vault hubs, link, satellites and history built from it."""
