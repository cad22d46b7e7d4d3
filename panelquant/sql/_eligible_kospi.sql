-- needs: eligible_universe
SELECT * FROM eligible_universe WHERE corp_cls = 'Y'
