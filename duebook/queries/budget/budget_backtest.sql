-- uses: backtest_months
SELECT * EXCLUDE (model_name) FROM backtest_months WHERE model_name = 'TRAIN_24'
